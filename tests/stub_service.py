"""An in-memory log service stub with fault injection."""

import sys

from pyspark import cloudpickle

from shardtide.sources.client import Entry, InvalidRequest, Page, Shard

# Pickle this module by value because Python workers cannot import the tests package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StubClient:
    """Serve `shards`, a mapping of shard id to sequence numbers. Iterators are `shard/index`.

    A sequence number of None represents a range of the shard with no records.
    `faults` maps an iterator or a listing cursor (the shard id to list after) to a list of
    errors, each of which is raised once.
    """

    def __init__(self, shards, closed=(), faults=None):
        self.shards = shards
        self.closed = closed
        self.faults = {
            cursor: list(errors) for cursor, errors in (faults or {}).items()
        }
        self.seeks = []

    def _maybe_fail(self, cursor):
        if self.faults.get(cursor):
            raise self.faults[cursor].pop(0)

    def list_shards(self, stream_name, after, limit):
        self._maybe_fail(after)
        remaining = [
            Shard(shard) for shard in sorted(self.shards) if shard > (after or "")
        ]
        return remaining[:limit], len(remaining) > limit

    def seek(self, stream_name, shard_id, seek_type, sequence_number):
        self.seeks.append((seek_type, sequence_number))
        if shard_id not in self.shards:
            raise InvalidRequest("unknown_shard")
        sequence_numbers = self.shards[shard_id]
        if seek_type == "AFTER_SEQUENCE_NUMBER":
            skipped_positions = (
                i
                for i, n in enumerate(sequence_numbers, 1)
                if n and n <= int(sequence_number)
            )
            return f"{shard_id}/{max(skipped_positions, default=0)}"
        return f"{shard_id}/{len(sequence_numbers) if seek_type == 'LATEST' else 0}"

    def fetch(self, iterator, limit):
        self._maybe_fail(iterator)
        shard_id, index = iterator.split("/")
        sequence_numbers = self.shards[shard_id][int(index) :][:limit]
        index = int(index) + len(sequence_numbers)
        caught_up = index == len(self.shards[shard_id])
        end_of_shard = caught_up and shard_id in self.closed
        entries = [
            Entry(str(number), "k", b"x") for number in sequence_numbers if number
        ]
        return Page(
            entries,
            None if end_of_shard else f"{shard_id}/{index}",
            end_of_shard,
            caught_up,
        )
