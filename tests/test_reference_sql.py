import duckdb
import pytest

from ferry.plans import records


@pytest.mark.parametrize("name", sorted(records.REFERENCE_SQL))
def test_matches_reference_sql(spark, data_dir, name):
    sf = f"{data_dir}/sf0.001"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW out_records AS SELECT * FROM '{sf}/out_records.parquet'")
    ref = con.execute(records.REFERENCE_SQL[name]).fetchdf()
    ours = getattr(records, name)(spark, sf).toPandas()
    cols = list(ref.columns)
    a = sorted(map(tuple, ours[cols].astype(str).values.tolist()))
    b = sorted(map(tuple, ref[cols].astype(str).values.tolist()))
    assert a == b
