"""Apply vectorized functions to a DataFrame's text column in cache-sized chunks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cabledger.llm.words import sizes_to_offsets

CHUNK_BYTES = 1 << 20
# Per-row overhead added to the text size. Caps the rows per chunk when texts are very short.
ROW_BYTES = 64

_PACKAGE = Path(__file__).resolve().parents[1]
_SHIP_PACKAGE_LOCK = Lock()


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8 and replace nulls with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES``. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def ship_package_to_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers once per application, without changing any config.

    Does nothing if the package was imported from an archive, since it was then already
    distributed with the application.
    """
    archive = Path(
        SparkFiles.getRootDirectory(), _PACKAGE.name + "-source", _PACKAGE.name + ".zip"
    )
    with _SHIP_PACKAGE_LOCK:
        if archive.exists() or not _PACKAGE.is_dir():
            return
        archive.parent.mkdir(exist_ok=True)
        with ZipFile(archive, "w") as zip_file:
            for module in _PACKAGE.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        spark.sparkContext.addPyFile(str(archive))


def with_text_columns(
    docs: DataFrame,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    text: Column | str = "text",
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each chunk of texts.

    Only the text column is serialized to the Python workers, and no shuffle is required.
    """
    ship_package_to_workers(docs.sparkSession)
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_chunks(batch):
                pairs = zip(compute(texts), fields, strict=True)
                columns = [pa.array(values, field.type) for values, field in pairs]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Mark the UDF nondeterministic so a downstream filter on its result doesn't re-evaluate it.
    compute_udf = arrow_udf(compute_columns, struct_type).asNondeterministic()
    temp_col = f"computed_{uuid.uuid4().hex}"
    computed_df = docs.withColumn(temp_col, compute_udf(sanitize_text(text)))
    return computed_df.withColumns(
        {name: col(temp_col)[name] for name in struct_type.names}
    ).drop(temp_col)
