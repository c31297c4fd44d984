"""A cuckoo filter over digests (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from array import array
from collections.abc import Collection

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 200
_EMPTY_SLOT = 0


class CuckooFilter:
    """A probabilistic set that stores a 16-bit fingerprint per digest and supports deletion.

    It has no false negatives and a false positive rate of about 1 in 8,000. Each fingerprint is
    stored in one of two buckets, and either bucket can be derived from the other and the
    fingerprint.
    """

    def __init__(self, table: bytes):
        self._tags = array("H", table)
        self.nests = len(self._tags) // _SLOTS_PER_BUCKET

    @classmethod
    def holding(
        cls, digests: Collection[bytes], num_buckets: int = 8
    ) -> "CuckooFilter":
        """Build from distinct digests, doubling ``num_buckets`` (a power of two) until they fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
            if all(map(cuckoo_filter.add, digests)):
                return cuckoo_filter
            num_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._tags.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._address(digest)
        return (
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
            is not None
        )

    def add(self, digest: bytes) -> bool:
        """Insert a digest. False means overflow: a fingerprint was lost, so rebuild the filter."""
        fingerprint, bucket = self._address(digest)
        for eviction in range(_MAX_EVICTIONS):
            slot = self._find(_EMPTY_SLOT, bucket, self._other(bucket, fingerprint))
            if slot is not None:
                self._tags[slot] = fingerprint
                return True
            slot = (
                bucket * _SLOTS_PER_BUCKET
                + (fingerprint + eviction) % _SLOTS_PER_BUCKET
            )
            fingerprint, self._tags[slot] = self._tags[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest. It must have been added, or a colliding entry may be removed instead."""
        fingerprint, bucket = self._address(digest)
        self._tags[
            self._find(fingerprint, bucket, self._other(bucket, fingerprint))
        ] = _EMPTY_SLOT

    def _address(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) % self.nests,
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) % self.nests

    def _find(self, fingerprint: int, *buckets: int) -> int | None:
        for bucket in buckets:
            start = bucket * _SLOTS_PER_BUCKET
            if fingerprint in self._tags[start : start + _SLOTS_PER_BUCKET]:
                return self._tags.index(fingerprint, start)
        return None
