"""Records with line breaks inside quotes, against a reader that goes sign by sign. All texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from landfall.plans import loads
from landfall.sources.quoted import read_quoted_records


def records(text):
    """(line, record) of every record; a record ends at the first line feed outside quotes."""
    out, start, line, inside, own = [], 1, 1, False, ""
    for c in text:
        inside ^= c == '"'
        line += c == "\n"
        if c == "\n" and not inside:
            out.append((start, own))
            start, own = line, ""
        else:
            own += c
    return [*out, (start, own.removesuffix("\n"))] if own else out


@pytest.mark.parametrize("split", ["200b", "128m"])
def test_records_do_not_depend_on_where_files_are_split(spark, tmp_path, split):
    draw, expected = random.Random(split), []
    for name in ("a.txt", "b.txt", "never closed.txt"):
        text = "".join(draw.choices(['"', "\n", "ab|", "é", '""', "\r", '"x\n\ny"'], [2, 6, 20, 3, 1, 1, 3], k=500))
        if (text.count('"') % 2 == 1) == (name != "never closed.txt"):
            text += '"'
        text += "\nend\n"
        (tmp_path / name).write_bytes(text.encode())
        expected += [(name.replace(" ", "%20"), *r) for r in records(text)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = read_quoted_records(spark, str(tmp_path)).select("file_name", "line_number", "line").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, found)) == sorted(expected)


def test_loaded_fields_are_exact(spark, tmp_path):
    texts = ['a|b "c" \n\n|', "", None, '"', '""\n', " x\r", "long " * 20_000 + '|"' * 20_000, "mark \x1f| here"]
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for t in texts]
    (tmp_path / "d.txt").write_bytes(("h\n" + "".join(f"{i}|\"en\"||{t}\n" for i, t in enumerate(quoted))).encode())
    (tmp_path / "bad.txt").write_text('h\n1|"en"||"open\n2|"en"||x\n')
    rows = loads.load_quoted_line_breaks(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.lang, r.source, r.text) for r in rows] == [(i, "en", None, t) for i, t in enumerate(texts)]
    assert [r.line_number for r in rows] == [2, 5, 6, 7, 8, 10, 11, 12]


def test_an_empty_folder_has_no_records(spark, tmp_path):
    (tmp_path / "empty.txt").write_text("")
    assert read_quoted_records(spark, str(tmp_path)).where(F.lit(True)).count() == 0
