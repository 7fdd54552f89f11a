"""Tests that texts are passed to Python in size-bounded batches without being split."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from tests.rows import collect_sorted_rows
from wattledger.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    map_batches,
    with_computed_columns,
)

TEXT_BYTES = 10_000


def make_text_df(session, n_rows, text_bytes):
    return session.range(n_rows, numPartitions=1).selectExpr(
        f"repeat(id % 10, {text_bytes}) AS text"
    )


def batch_sizes(docs):
    """Return the distinct batch sizes, in bytes, seen by the two batch helpers."""

    def measure_batch(values):
        return {"size": [pc.sum(pc.binary_length(values)).as_py()] * len(values)}

    computed_df = with_computed_columns(
        docs, "size long", measure_batch, chunk_bytes=2**30
    )
    mapped_df = map_batches(
        docs, "size long", lambda batches: (measure_batch(b["text"]) for b in batches)
    )
    return {
        size
        for df in (computed_df, mapped_df)
        for (size,) in collect_sorted_rows(df, "size")
    }


@pytest.mark.parametrize("chosen", [None, 2 * BATCH_BYTES])
def test_batch_size_uses_session_config_or_default(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_SETTING, chosen)
    max_batch_bytes = max(batch_sizes(make_text_df(session, 2000, TEXT_BYTES)))
    assert max_batch_bytes == pytest.approx(chosen or BATCH_BYTES, abs=2 * TEXT_BYTES)


def test_text_exceeding_batch_size_is_not_split(spark):
    assert batch_sizes(make_text_df(spark.newSession(), 2, 2 * BATCH_BYTES)) == {
        2 * BATCH_BYTES
    }
