import os

from landfall.sources.text import read_text_lines


def test_line_numbers_across_splits(spark, tmp_path):
    # Made-up files: one large enough to be read in several splits, one with
    # CRLF endings and a blank line, one empty line at the end.
    big = [f"{i}|name {i}|city" for i in range(1, 30001)]
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "big.txt").write_text("\n".join(big) + "\n")
    (tmp_path / "t" / "crlf.txt").write_bytes(b"a|b\r\n1|x\r\n\r\n2|y\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_text_lines(spark, str(tmp_path / "t")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name, {})[r.line_number] = r.line
    assert set(by_file) == {"big.txt", "crlf.txt"}
    assert by_file["big.txt"] == {i: line for i, line in enumerate(big, start=1)}
    assert by_file["crlf.txt"] == {1: "a|b\r", 2: "1|x\r", 3: "\r", 4: "2|y\r"}
    assert all(r.landed_at is not None for r in got)


def test_loads_text_files_like_line_tables(spark, data_dir, tmp_path):
    """Writing landed lines out as text and reading them back gives the same lines."""
    from landfall.sources.landed import read_landed

    lines = read_landed(spark, f"{data_dir}/sf0.01", "listing").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_number] = r.line
    for name, content in files.items():
        path = tmp_path / "landing" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("\n".join(content[i] for i in sorted(content)) + "\n")
    back = read_text_lines(spark, str(tmp_path / "landing")).collect()
    assert sorted((r.file_name, r.line_number, r.line) for r in back) == \
        sorted((r.file_name, r.line_number, r.line) for r in lines)


def test_load_text_folder_matches_line_table_load(spark, data_dir, tmp_path):
    from landfall.plans.loads import load_table, load_text_folder
    from landfall.sources.landed import read_landed

    lines = read_landed(spark, f"{data_dir}/sf0.01", "venue").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_number] = r.line
    for name, content in files.items():
        path = tmp_path / "landing" / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("\n".join(content[i] for i in sorted(content)) + "\n")
    a = load_text_folder(spark, str(tmp_path / "landing"), "venue").collect()
    b = load_table(spark, f"{data_dir}/sf0.01", "venue").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_text_files_stream_in_as_they_land(spark, data_dir, tmp_path):
    """Landed text files are loaded on arrival, each once, across restarts."""
    from landfall import tables as tb
    from landfall.plans.loads import load_table
    from landfall.sources.landed import read_landed
    from landfall.streaming.arrival import ArrivalLoader

    lines = read_landed(spark, f"{data_dir}/sf0.01", "sales").collect()
    files = {}
    for r in lines:
        files.setdefault(r.file_name, {})[r.line_number] = r.line
    landing = tmp_path / "landing"
    loader = ArrivalLoader(spark, str(landing), "sales", str(tmp_path / "out"), file_format="text")
    names = sorted(files)
    for i, name in enumerate(names):
        path = landing / name
        os.makedirs(path.parent, exist_ok=True)
        path.write_text("\n".join(files[name][n] for n in sorted(files[name])) + "\n")
        q = loader.start()
        q.awaitTermination()
    q = loader.start()
    q.awaitTermination()
    cols = tb.SALES.column_names + ["file_name", "line_number"]
    got = sorted(map(tuple, loader.rows().select(*cols).collect()))
    want = sorted(map(tuple, load_table(spark, f"{data_dir}/sf0.01", "sales").select(*cols).collect()))
    assert got == want
