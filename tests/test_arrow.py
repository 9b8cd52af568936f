import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from baleyard.functions.arrow import _iter_non_null_values, apply_arrow_udf


def test_iterates_long_strings_without_materializing_batch():
    batch = pa.array(["x" * 100_000] * 100)
    tracemalloc.start()
    try:
        assert list(map(len, _iter_non_null_values(batch))) == [100_000] * 100
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 10
    finally:
        tracemalloc.stop()


def test_arrow_udf_preserves_row_alignment_with_nulls(spark):
    texts = F.expr("if(id % 3 = 1, NULL, repeat('x', int(id)))")
    lengths = (
        spark.range(0, 200, 1, 1)
        .select(apply_arrow_udf(len, texts, "bigint"))
        .collect()
    )
    assert [row[0] for row in lengths] == [
        None if n % 3 == 1 else n for n in range(200)
    ]
