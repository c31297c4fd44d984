"""Analytics implemented as DataFrame transformations. None of them reads or writes storage."""
