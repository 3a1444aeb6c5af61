import datetime as dt
import gzip
import os

from reelhouse.plans.profiling import profile_files
from reelhouse.sources.landing import Landing
from reelhouse.sources.tsv import (decompress_folder, data_row_counts, file_row_counts, read_dump, read_tsv,
                                   with_line_numbers, write_tsv)

L = dt.datetime(2026, 4, 30, tzinfo=dt.timezone.utc)

HEADER = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
ROWS = [
    "tt0000001\tmovie\tPlain\tPlain\t0\t1999\t\\N\t90\tDrama,Action\n",
    # Made-up row whose titles open with an unmatched double quote.
    'tt0000002\tmovie\t"Open\t"Open\t0\t1999\t\\N\t\\N\t\\N\n',
    "tt0000003\tshort\t  spaced  \tx\t\t2001\t\\N\t5\tShort\n",
]


def _write(path, text, compress=False):
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_read_dump_keeps_quotes_and_text(spark, scratch):
    path = os.path.join(scratch, "title.basics.tsv.gz")
    _write(path, HEADER + "".join(ROWS), compress=True)
    df = read_dump(spark, path, L)
    assert df.columns[:9] == ["tconst", "titletype", "primarytitle", "originaltitle", "isadult", "startyear",
                              "endyear", "runtimeminutes", "genres"]
    rows = {r.tconst: r for r in df.collect()}
    assert rows["tt0000002"].primarytitle == '"Open'
    assert rows["tt0000002"].startyear == "1999"
    assert rows["tt0000003"].primarytitle == "  spaced  "
    assert rows["tt0000003"].isadult is None
    assert rows["tt0000001"].endyear is None
    r = rows["tt0000001"]
    assert r.load_dt == dt.datetime(2026, 4, 30)
    assert r.source_file_path.endswith("title.basics.tsv.gz")
    assert r.source_file_version is not None


def test_default_quoting_shifts_fields(spark, scratch):
    path = os.path.join(scratch, "title.basics.tsv")
    _write(path, HEADER + "".join(ROWS))
    quoted = {r.tconst: r for r in read_dump(spark, path, L, quoting=True).collect()}
    assert quoted["tt0000002"].isadult != "0"
    plain = {r.tconst: r for r in read_dump(spark, path, L).collect()}
    assert plain["tt0000002"].isadult == "0"


def test_file_row_counts_mixed_layouts(spark, scratch):
    _write(os.path.join(scratch, "a.tsv.gz"), HEADER + "".join(ROWS), compress=True)
    _write(os.path.join(scratch, "codes.tsv"), "code\tcountry\nNA\tNamibia\n\nXX\t\n")
    got = {r.file_name: (r.columns, r.rows) for r in file_row_counts(spark, scratch).collect()}
    assert got == {"a.tsv.gz": (9, 3), "codes.tsv": (2, 2)}


def test_file_row_counts_sort_no_lines(spark, scratch):
    _write(os.path.join(scratch, "a.tsv.gz"), HEADER + "".join(ROWS), compress=True)
    assert "SortAggregate" not in file_row_counts(spark, scratch)._jdf.queryExecution().executedPlan().toString()


def test_profile_shares_out_the_rows_of_gzip_files(spark, scratch):
    _write(os.path.join(scratch, "a.tsv.gz"), HEADER + "".join(ROWS), compress=True)
    profiled = profile_files(spark, scratch)
    assert "Repartition" in profiled._jdf.queryExecution().optimizedPlan().toString()
    assert {r.column_name: (r.rows, r.nulls) for r in profiled.collect()}["endYear"] == (3, 3)


def test_decompress_round_trip(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    _write(os.path.join(src, "title.basics.tsv.gz"), HEADER + "".join(ROWS), compress=True)
    written = decompress_folder(spark, src, os.path.join(scratch, "out"))
    assert [os.path.basename(p) for p in written] == ["title.basics.tsv"]
    assert {r.file_name: r.rows for r in data_row_counts(spark, written).collect()} == {"title.basics.tsv": 3}
    with open(os.path.join(scratch, "out", "title.basics.tsv"), encoding="utf-8") as f:
        assert f.read() == HEADER + "".join(ROWS)


def test_decompress_in_parts_keeps_every_line(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    more = [f"tt1{i:06d}\tmovie\t#{i} \\ '\"\tÉtat, {i}\t0\t\\N\t\t \t\n" for i in range(500)]
    _write(os.path.join(src, "title.basics.tsv.gz"), HEADER + "".join(ROWS + more), compress=True)
    (folder,) = decompress_folder(spark, src, os.path.join(scratch, "out"), parts=3)
    texts = []
    for name in os.listdir(folder):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                texts.append(f.readlines())
    assert len(texts) == 3 and all(lines[0] == HEADER and len(lines) > 1 for lines in texts)
    assert sorted(line for lines in texts for line in lines[1:]) == sorted(ROWS + more)
    assert {r.file_name: r.rows for r in data_row_counts(spark, [folder]).collect()} == {"title.basics.tsv": 503}


def test_write_tsv_round_trip(spark, scratch):
    df = spark.createDataFrame([("gb", "United Kingdom"), ("zz", ""), (None, " x ")], "code string, country string")
    path = os.path.join(scratch, "list")
    write_tsv(df.coalesce(1), path)
    back = sorted(read_tsv(spark, path).collect(), key=repr)
    assert [tuple(r) for r in back] == sorted([("gb", "United Kingdom"), ("zz", None), (None, " x ")], key=repr)


def test_line_numbers_follow_file_order(spark, scratch):
    lines = [f"{i}\tv{i}\n" for i in range(5000)]
    _write(os.path.join(scratch, "big.tsv"), "n\tv\n" + "".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = with_line_numbers(read_tsv(spark, os.path.join(scratch, "big.tsv")))
        got = df.select("n", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5000
    assert all(int(r.n) == r.line_no for r in got)


def test_a_dump_in_several_files_is_one_dump(spark, scratch):
    dump = os.path.join(scratch, "in", "title.basics.tsv.gz")
    os.makedirs(dump)
    _write(os.path.join(dump, "part-0.gz"), HEADER + "".join(ROWS[:2]), compress=True)
    _write(os.path.join(dump, "part-1.gz"), HEADER + ROWS[2], compress=True)
    landed = Landing(spark, os.path.join(scratch, "in"), layout="dumps").bronze("title_basics", L)
    assert sorted(r.tconst for r in landed.collect()) == ["tt0000001", "tt0000002", "tt0000003"]
    written = decompress_folder(spark, os.path.join(scratch, "in"), os.path.join(scratch, "plain"))
    assert [tuple(r) for r in data_row_counts(spark, written).collect()] == [("title.basics.tsv", 3)]


def test_rows_of_a_gzip_file_are_dealt_out_unsorted(spark, scratch, capfd):
    path = os.path.join(scratch, "codes.tsv.gz")
    _write(path, "code\n" + "".join(f"c{n:04d}\n" for n in range(1000)), compress=True)
    rows = read_tsv(spark, path, partitions=4)
    rows.explain()
    assert "RoundRobinPartitioning" not in capfd.readouterr().out
    sizes = [len(part) for part in rows.rdd.glom().collect()]
    assert len(sizes) == 4 and min(sizes) > 150 and sum(sizes) == 1000
