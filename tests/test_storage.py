"""Written tables: plain writes never touch existing data, repeated ones replace their own partitions."""

import pytest
from pyspark.sql import functions as F
from tillpulse.sources.storage import read_partitions, replace_partitions, stored, write_new


def test_a_repeated_write_replaces_its_own_partitions_only(spark, tmp_path):
    table = str(tmp_path / "t")
    assert read_partitions(spark, table, "id long, part string").count() == 0
    for part, n in (("a", 3), ("b", 5), ("a", 2), ("c", 0)):
        replace_partitions(spark.range(n).withColumn("part", F.lit(part)), table, ["part"])
    got = read_partitions(spark, table, "id long, part string").groupBy("part").count().collect()
    assert sorted(map(tuple, got)) == [("a", 2), ("b", 5)]
    assert read_partitions(spark, table, "id long, part string", ["part=b", "part=z"]).count() == 5


def test_stored_tables_read_back_even_if_empty(spark, tmp_path):
    rows = spark.range(4).withColumn("k", F.col("id") % 2)
    assert sorted(map(tuple, stored(rows, str(tmp_path / "a"), ["k"]).select("id", "k").collect())) == [(0, 0), (1, 1), (2, 0), (3, 1)]
    assert stored(rows.limit(0), str(tmp_path / "b"), ["k"]).count() == 0


def test_plain_files_need_a_new_location(spark, tmp_path):
    path = tmp_path / "p"
    path.mkdir()
    write_new(spark.range(4), str(path))
    with pytest.raises(FileExistsError):
        write_new(spark.range(5), str(path))
    assert spark.read.parquet(str(path)).count() == 4


def test_command_line_query_writes_once(spark, sf_dir, tmp_path):
    from tillpulse import cli

    out = str(tmp_path / "sample")
    cli.main(["query", "member_hash_sample", "--input", sf_dir, "--output", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(FileExistsError):
        cli.main(["query", "member_hash_sample", "--input", sf_dir, "--output", out])


def test_erasing_members_again_removes_nothing_more(spark, data_root, tmp_path):
    from tillpulse.plans.warehouse import erase_members

    first = {r.table_name: r for r in erase_members(spark, f"{data_root}/sf0.001", str(tmp_path / "once")).collect()}
    again = {r.table_name: r for r in erase_members(spark, str(tmp_path / "once"), str(tmp_path / "twice")).collect()}
    assert first["members"].rows_deleted > 0 and first["receipts"].ids_cleared > 0
    assert all(r.rows_deleted == r.ids_cleared == 0 and r.rows_before == first[n].rows_after for n, r in again.items())
