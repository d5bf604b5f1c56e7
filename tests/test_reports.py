import duckdb
import pytest

from landfall.plans import landing_audit


def _duck(data_dir, scale, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{scale}/{t}.parquet'")
    return con


def _norm(rows):
    return sorted(tuple(str(v) if v is not None else None for v in r) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_and_rewritten_match_sql(spark, data_dir, scale):
    con = _duck(data_dir, scale, ["landing_files"])
    d = f"{data_dir}/{scale}"
    late = landing_audit.late_file_report(spark, d).select("file_id", "lag_days").collect()
    assert _norm(late) == _norm(con.execute(f"SELECT file_id, lag_days FROM ({landing_audit.LATE_FILES_SQL})").fetchall())
    rew = landing_audit.rewritten_path_report(spark, d).select("path", "n_versions", "last_removed").collect()
    assert _norm(rew) == _norm(con.execute(f"SELECT path, n_versions, last_removed FROM ({landing_audit.REWRITTEN_PATHS_SQL})").fetchall())


def test_notification_dedup_counts_each_message_once(spark, data_dir):
    d = f"{data_dir}/odd"
    con = _duck(data_dir, "odd", ["file_events"])
    got = landing_audit.notification_path_dedup(spark, d).agg({"n_messages": "sum"}).first()[0]
    want = con.execute("SELECT count(DISTINCT message_id) FROM file_events WHERE event_type IN ('created','modified')").fetchone()[0]
    assert got == want
