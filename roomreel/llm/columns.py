"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

_INPUT = "_arrow_input"
#: Rows computed at a time, so that a task holds few results besides its input.
ROWS = 1_000


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """``df`` less any column named in ``names`` (letter case does not count, as in Spark)."""
    taken = {name.lower() for name in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, source: str, added: T.StructType,
                compute: Callable[[pa.Array], list], keep_source: bool = True) -> DataFrame:
    """Add columns that ``compute`` makes from the Arrow array of the column ``source``.

    ``compute`` gets the values of up to ``ROWS`` rows and returns one list or Arrow array for each
    added column. Other columns pass through; one that has an added column's name is replaced.
    """
    rest = without(df, [f.name for f in added] + ([] if keep_source else [source]))
    rows = df.select(*[df[f"`{c}`"] for c in rest.columns], df[f"`{source}`"].alias(_INPUT))
    types = [to_arrow_type(f.dataType) for f in added]
    names = [*rest.columns, *[f.name for f in added]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                made = compute(batch.column(batch.num_columns - 1))
                made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=names)
        # Workers wait for the next task with what they hold.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, T.StructType([*rest.schema.fields, *added.fields]))
