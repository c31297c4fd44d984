-- uses: performance_lines
WITH launches AS (
    SELECT product_code, market, names,
           try_cast(regexp_extract(cells[list_position(names, 'Ob Date')], '^\d{4}-\d\d-\d\d$')
                    AS DATE) AS ob_date,
           [try_cast(regexp_extract(trim(translate(cell, '$,', ''), ' '), '^-?\d+(\.\d+)?$') AS DOUBLE)
            FOR cell IN cells] AS amounts
    FROM performance_lines
    WHERE market IS NOT NULL AND cells[4] = 'Game Revenue (5)'
    QUALIFY row_number() OVER (
        PARTITION BY product_code, market, ob_date ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT product_code, market, ob_date,
       coalesce(amounts[list_position(names, 'Grand Total')], list_sum(m), 0) AS grand_total,
       m[1] AS m0, m[2] AS m1, m[3] AS m2, m[4] AS m3, m[5] AS m4, m[6] AS m5, m[7] AS m6,
       m[8] AS m7, m[9] AS m8, m[10] AS m9, m[11] AS m10, m[12] AS m11, m[13] AS m12,
       m[14] AS m13, m[15] AS m14, m[16] AS m15, m[17] AS m16, m[18] AS m17, m[19] AS m18,
       m[20] AS m19, m[21] AS m20, m[22] AS m21, m[23] AS m22, m[24] AS m23, m[25] AS m24,
       m[26] AS m25, m[27] AS m26, m[28] AS m27, m[29] AS m28, m[30] AS m29, m[31] AS m30,
       m[32] AS m31, m[33] AS m32, m[34] AS m33, m[35] AS m34, m[36] AS m35, m[37] AS m36
FROM (SELECT *, [amounts[list_position(names, 'M' || n)] FOR n IN range(37)] AS m FROM launches)
