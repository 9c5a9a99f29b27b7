"""Posts behind replies, from files cut and ordered at random, with restarts; all rows are made up."""

from __future__ import annotations

import random
import tempfile

import pytest

from compare import spark_rows
from threadrank.operators.state import reply_post_map
from threadrank.sources.tables import all_comment_deliveries
from threadrank.streaming.jobs import file_stream, run_stream
from threadrank.streaming.replies import posts_of_parents, reply_post_table, store_pairs

SCHEMA = "seq bigint, batch_no bigint, comment_id bigint, parent_comment_id bigint, parent_post_id bigint"


@pytest.mark.parametrize("seed", [1, 2])
def test_any_cut_and_order_gives_the_batch_state(spark, seed):
    rng = random.Random(seed)
    rows = [
        (i, i // 6, rng.randrange(25), rng.choice([None, -1, *range(25)]), rng.choice([None, -1, 100, 101, 102]))
        for i in range(240)
    ]
    landed = [*rows, *rng.sample(rows, 20)]  # some rows land twice
    rng.shuffle(landed)
    work = tempfile.mkdtemp(prefix="run-")
    for start in range(0, len(landed), 130):  # the job stops and goes on after every file
        spark.createDataFrame(landed[start : start + 130], SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/in")
        schema = spark.read.parquet(f"{work}/in").schema
        pairs = posts_of_parents(file_stream(spark, f"{work}/in", schema), file_stream(spark, f"{work}/in", schema))
        run_stream(pairs, store_pairs(f"{work}/out", preview_rows=3), f"{work}/checkpoint")
    want = reply_post_map(all_comment_deliveries(spark.createDataFrame(rows, SCHEMA)))
    assert want.count() > 10
    assert spark_rows(reply_post_table(spark, f"{work}/out")) == spark_rows(want)
    assert spark.read.parquet(f"{work}/out/reply_previews").groupBy("epoch").count().where("count > 3").isEmpty()
