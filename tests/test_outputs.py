"""Versioned outputs, the batch job, version discovery and the integrity audit."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstats import schemas
from reelstats.operators import ranking, stats
from reelstats.plans import audit, batch_job
from reelstats.sources.parquet import read_parquet, versioned_path, write_versioned


@pytest.fixture(scope="module")
def inputs(spark):
    # Made-up catalogue rows and ratings for the test.
    movies = spark.createDataFrame([(1, "A (1990)", "Drama"), (2, "B (1991)", None),
                                    (2, "B2 (1991)", "War"), (3, "C", "Comedy")], schemas.MOVIES)
    ratings = spark.createDataFrame([(1, 1, 5.0, 10), (1, 2, 4.0, 11), (2, 1, None, 12),
                                     (2, 9, 3.0, 13), (None, 1, 1.0, 14), (1, 2, 4.0, 11)],
                                    schemas.RATINGS)
    return movies, ratings


def test_same_version_replaces_new_version_keeps(spark, inputs, tmp_path):
    movies, ratings = inputs
    mr = stats.movie_ratings(movies, ratings)
    root = str(tmp_path)
    write_versioned(mr, root, "movie_ratings", "20240101000000")
    write_versioned(mr, root, "movie_ratings", "20240101000000")
    write_versioned(mr.limit(1), root, "movie_ratings", "20240102000000")
    v1 = read_parquet(spark, versioned_path(root, "movie_ratings", "20240101000000"))
    assert v1.count() == mr.count() == 3
    assert v1.schema == mr.schema
    assert read_parquet(spark, versioned_path(root, "movie_ratings", "20240102000000")).count() == 1


def _text_inputs(spark, movies, ratings, folder):
    for name, df in (("movies.dat", movies), ("ratings.dat", ratings)):
        df.select(F.concat_ws("::", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
                  ).coalesce(1).write.text(os.path.join(folder, name))


def test_job_writes_both_outputs_under_one_version(spark, inputs, tmp_path):
    movies, ratings = inputs
    data = str(tmp_path / "in")
    _text_inputs(spark, movies, ratings, data)
    paths = batch_job.run(spark, data, str(tmp_path / "out"), "20240301000000")
    assert set(paths) == {"movie_ratings", "top_movies"}
    rows = {r.dataset: r for r in batch_job.summarize(spark, paths).collect()}
    assert rows["movie_ratings"].n_rows == 3 and rows["top_movies"].n_rows == 6
    assert batch_job.version_status(spark, str(tmp_path / "out"), "20240301000000") == \
        {"movie_ratings": True, "top_movies": True}


def test_dry_run_writes_nothing_and_missing_input_fails(spark, inputs, tmp_path):
    movies, ratings = inputs
    data = str(tmp_path / "in")
    _text_inputs(spark, movies, ratings, data)
    out = str(tmp_path / "out")
    assert batch_job.run(spark, data, out, dry_run=True) == {}
    assert not os.path.exists(out)
    schema = [tuple(r) for r in batch_job.output_schema(spark, data).collect()]
    assert ("top_movies", 5, "rank", "int") in schema and len(schema) == 11
    with pytest.raises(Exception):
        batch_job.run(spark, str(tmp_path / "missing"), out, "20240301000000")
    assert not os.path.exists(out)


def test_latest_complete_version_ignores_partial(spark, inputs, tmp_path):
    movies, ratings = inputs
    root = str(tmp_path)
    assert batch_job.latest_complete_version(spark, root).count() == 0
    batch_job.run_from_tables(movies, ratings, root, "20240101000000")
    batch_job.run_from_tables(movies, ratings, root, "20240102000000")
    write_versioned(stats.movie_ratings(movies, ratings), root, "movie_ratings", "20240103000000")
    partial = versioned_path(root, "top_movies", "20240103000000")
    ranking.top_k(ratings).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    got = batch_job.latest_complete_version(spark, root)
    assert {r.version for r in got.collect()} == {"20240102000000"}
    assert got.columns[0] == "version" and got.count() == 3


def test_audit_counts_and_empty(spark, inputs, tmp_path):
    _, ratings = inputs
    path = write_versioned(ranking.top_k(ratings), str(tmp_path), "top_movies", "1")
    row = audit.parquet_audit(spark, path).collect()[0]
    assert (row.n_rows, row.n_userId, row.n_rating, row.n_rank) == (6, 5, 5, 6)
    empty = write_versioned(ranking.top_k(ratings).limit(0), str(tmp_path), "top_movies", "2")
    assert tuple(audit.parquet_audit(spark, empty).collect()[0]) == (0,) * 6


def test_audit_fails_on_damaged_page(spark, tmp_path):
    # A made-up table, written and then deliberately damaged on disk.
    df = spark.range(0, 200000).select((F.col("id") * 7919 % 100003).alias("a"),
                                       (F.col("id") % 13).cast("float").alias("b"))
    src = str(tmp_path / "src")
    df.coalesce(1).write.parquet(src)
    part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    damaged = tmp_path / "damaged"
    damaged.mkdir()
    target = str(damaged / part)
    shutil.copyfile(os.path.join(src, part), target)
    meta = pq.ParquetFile(target).metadata
    offset = meta.row_group(0).column(0).data_page_offset
    with open(target, "r+b") as fh:
        fh.seek(offset + 40)
        fh.write(b"\x00" * 200)
    assert spark.read.parquet(str(damaged)).count() == 200000
    with pytest.raises(Exception):
        audit.parquet_audit(spark, str(damaged)).collect()
