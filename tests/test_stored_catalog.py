"""A stored catalog kept current by merges, in any order, repeated and stopped."""

import random

from cellflow.plans import store
from cellflow.plans.sql import STORED_CATALOG_SQL
from cellflow.sources.catalog import CATALOG_SCHEMA

from compare import duck, rows_diff


def _lines():
    """Made-up lines of 40 cells, with ties in ``updated``, invalid numbers and texts that differ in case or space."""
    rng = random.Random(3)
    texts = ["GSM", "gsm", "GSM ", "LTE"]
    return [(i, "454.csv", rng.choice(texts), 454, 0, rng.randint(1, 2), str(rng.randint(1, 5)), None,
             rng.choice(["114.0", "", None, "n/a"]), "22.6", "900", i, 1, 0, rng.randint(1, 6), None)
            for i in range(300)]


def _rows(df):
    return sorted(map(repr, df.collect()))


def _newest(lines):
    found = {}
    for line in sorted(lines, key=lambda x: (x[14], x[0])):
        found[line[2:7]] = line
    return list(found.values())


def test_split_order_and_repetition_do_not_matter(spark, tmp_path):
    lines = _lines()
    want = _rows(spark.createDataFrame(_newest(lines), CATALOG_SCHEMA))
    for seed in (1, 2):
        random.Random(seed).shuffle(lines)
        parts = [lines[k::3] for k in range(3)]
        for part in [*parts, parts[0], []]:
            got = store.merge_catalog(spark, spark.createDataFrame(part, CATALOG_SCHEMA), str(tmp_path / f"s{seed}"))
        assert _rows(got) == want


def test_a_stopped_merge_changes_nothing_and_can_be_repeated(spark, tmp_path):
    path, lines = str(tmp_path / "stored"), _lines()
    before = _rows(store.merge_catalog(spark, spark.createDataFrame(lines[:150], CATALOG_SCHEMA), path))
    # What a merge leaves that stops while it writes: part of the other copy, and no record of the merge.
    spark.createDataFrame(lines[150:180], CATALOG_SCHEMA).write.parquet(f"{path}/copy=0")
    assert _rows(store.read_stored_catalog(spark, path)) == before
    after = store.merge_catalog(spark, spark.createDataFrame(lines[150:], CATALOG_SCHEMA), path)
    assert _rows(after) == _rows(spark.createDataFrame(_newest(lines), CATALOG_SCHEMA))


def test_merging_all_exports_again_changes_nothing(spark, data_root, tmp_path):
    for folder in (f"{data_root}/odd", f"{data_root}/sf0.001"):
        path = str(tmp_path / folder.rsplit("/", 1)[-1])
        want = duck(folder, STORED_CATALOG_SQL)
        for _ in range(2):
            assert rows_diff(store.catalog_merge(spark, folder, path).collect(), want) is None


def test_an_empty_catalog_is_stored_as_such(spark, tmp_path):
    empty = str(tmp_path / "in")
    spark.createDataFrame([], CATALOG_SCHEMA).write.parquet(f"{empty}/cell_catalog.parquet")
    assert store.catalog_merge(spark, empty, str(tmp_path / "stored")).count() == 0
