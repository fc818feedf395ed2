"""Ordered per-key folds for rules whose outcome depends on earlier accepted rows.

A guarded rule ("reject a decrease above the balance") cannot be written as a prefix
sum or a window function: whether a row is accepted depends on which earlier rows
were.  The fold below shuffles once on the key, sorts each partition by (key, order)
and streams the sorted Arrow record batches through a small Python state machine.  Only the
current key's state is held in memory, never a whole group, so a key with a third of
all rows costs time in one task but not memory.  The state machine is the only
per-row Python; the shuffle and sort are Spark's.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string


class FoldSpec:
    """A state machine for one key.

    ``start(key_row)`` returns a fresh state; ``step(state, row)`` returns the output
    rows for one input row; ``finish(state)`` returns rows emitted once the key's last
    row was seen.  Rows are plain dicts.
    """

    def start(self, row: dict) -> object:
        raise NotImplementedError

    def step(self, state: object, row: dict) -> list[dict]:
        raise NotImplementedError

    def finish(self, state: object) -> list[dict]:
        return []


def sorted_fold(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    spec_factory: Callable[[], FoldSpec],
    schema: str,
) -> DataFrame:
    """Run ``spec`` over each key's rows in ``order`` and return its output rows.

    Batches cross between the JVM and Python as Arrow record batches; output rows are
    built straight into Arrow under the declared schema.
    """
    keys = list(keys)
    struct = _parse_datatype_string(schema)
    arrow_schema = to_arrow_schema(struct)

    def emit(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = spec_factory()
        current = None
        state = None
        for batch in batches:
            out: list[dict] = []
            for row in batch.to_pylist():
                k = tuple(row[c] for c in keys)
                if k != current:
                    if current is not None:
                        out.extend(spec.finish(state))
                    current = k
                    state = spec.start(row)
                out.extend(spec.step(state, row))
            if out:
                yield emit(out)
        if current is not None:
            tail = spec.finish(state)
            if tail:
                yield emit(tail)

    prepared = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return prepared.mapInArrow(run, struct)
