import math
import os
import subprocess
import sys

from ferry.plans import formats

# made-up person rows with awkward text, for the test
ODD = [
    (1, 'Ana "Q"', "Reed, Jr", 41, "F", 70.5, 120.5),
    (2, "tab\there", "back\\slash", None, "x", float("nan"), 1e7),
    (3, "line\nbreak\r", "  two  spaces ", -1, None, None, 0.1),
    (4, "", "Zoë", 150, "f", 1.5e-7, -0.0),
    (5, "nul\0 \\\0", '\\\\n \\" \\', 1, "F", 1.0, 2.0),
]


def same(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float) and math.isnan(x):
            assert math.isnan(y)
        else:
            assert x == y, (a, b)


def test_record_text_round_trip(spark):
    df = spark.createDataFrame(ODD, formats.ROSTER_SCHEMA)
    lines = df.select(formats.format_record_text(df).alias("line"))
    text = [r["line"] for r in lines.collect()]
    assert all("\n" not in t for t in text)
    assert '{person_id=2,fname="tab\\there",lname="back\\\\slash",age=null,gender="x",score=NaN,' \
           'total=10000000.0}' in text
    good, bad = formats.parse_record_text(lines, keep=[], fields=formats.ROSTER_FIELDS)
    assert bad.count() == 0
    back = sorted(tuple(r) for r in good.collect())
    for a, b in zip(back, sorted(spark.createDataFrame(ODD, formats.ROSTER_SCHEMA).collect())):
        same(a, tuple(b))


def test_record_text_rejects(spark):
    bad_lines = ['{id=1,fname="a",lname="b",age=2,gender="F",score=1.0}',           # a field missing
                 '{id=1,fname=a,lname="b",age=2,gender="F",score=1.0,total=2.0}',    # unquoted string
                 '{id=1,fname="a",lname="b",age=n/a,gender="F",score=1.0,total=2.0}',
                 'id=1,fname="a",lname="b",age=2,gender="F",score=1.0,total=2.0}',   # missing brace
                 '{id=1,fname="a",lname="b",age=2,gender="F",score=1.0,total=2.0,x=1}']
    ok_line = '{total=2.0,id=1,fname="a",lname="b",age=2,gender="F",score=1.0}'
    df = spark.createDataFrame([(i, t) for i, t in enumerate(bad_lines + [ok_line])], "n long, line string")
    good, bad = formats.parse_record_text(df, keep=["n"])
    assert [r["n"] for r in good.collect()] == [5]
    assert sorted(r["n"] for r in bad.collect()) == [0, 1, 2, 3, 4]


def test_csv_parse(spark):
    lines = ['1,Ana,Reed,41,F,70.5,120.5', '2,"Reed, Jr","say ""hi""",3,M,,1e3', '3,a,b,n/a,F,1,2',
             '4,a,b,1,F,1', '5,a,b,1,F,1,2,3', '', '6,,"",7,X,NaN,NaN']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no long, line string")
    good, bad = formats.parse_person_csv(df, keep=["line_no"])
    got = {r["line_no"]: r for r in good.collect()}
    assert sorted(got) == [0, 1, 6]
    assert got[1]["fname"] == "Reed, Jr" and got[1]["lname"] == 'say "hi"' and got[1]["score"] is None
    assert got[6]["fname"] is None and got[6]["lname"] == ""
    assert sorted(r["line_no"] for r in bad.collect()) == [2, 3, 4]


def test_long_fields_and_empty_first_field(spark):
    import json

    from ferry.plans import formats as f
    fields = [("a", "string"), ("b", "string"), ("n", "int")]
    long = 'x "" ' * 20_000
    lines = spark.createDataFrame([(1, f'"{long}",y,1'), (2, ",y,2"), (3, "a,,")], "i int, line string")
    good, bad = f.parse_person_csv(lines, keep=["i"], fields=fields)
    assert bad.count() == 0
    assert {tuple(r) for r in good.collect()} == {(1, long.replace('""', '"'), "y", 1), (2, None, "y", 2), (3, "a", None, None)}
    record = "{a=" + json.dumps('q" \\ ' * 20_000) + ",b=null,n=3}"
    good, bad = f.parse_record_text(spark.createDataFrame([(1, record)], "i int, line string"), keep=["i"], fields=fields)
    assert [tuple(r) for r in good.collect()] == [(1, 'q" \\ ' * 20_000, None, 3)]


def test_csv_keeps_empty_strings_and_spaces(spark, tmp):
    from ferry.plans import formats as f
    rows = [(1, ""), (2, None), (3, " a\t"), (4, 'x,"y"'), (5, "two\nlines")]
    f.export_csv(spark.createDataFrame(rows, "i int, s string"), tmp + "/csv")
    assert sorted(map(tuple, f.import_csv(spark, tmp + "/csv", "i int, s string").collect())) == rows


def test_record_text_without_the_package_on_workers(tmp):
    """Workers that start in another folder get the package from the session."""
    top = os.path.dirname(os.path.dirname(os.path.abspath(formats.__file__)))
    job = f"""
import sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
sys.path.insert(0, {os.path.dirname(top)!r})
from ferry.plans import formats
df = spark.createDataFrame([(1, 0.5)], "n int, x double")
print("LINE", df.select(formats.format_record_text(df, [("n", "int"), ("x", "double")])).first()[0])
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", job], cwd=tmp, env=env, capture_output=True, text=True, timeout=120)
    assert "LINE {n=1,x=0.5}" in done.stdout, done.stderr[-2000:]
