import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from _oracle import assert_frames_match, check_against_sql

from barwise.plans import bars as P
from barwise.streaming.kline_upsert import KlineUpsertStream
from barwise.streaming.trade_bars import TradeBarStream

TRADE_BARS_QUERY = f"""WITH {P.TRADE_BARS_SQL}
SELECT coin, ts, open, high, low, close, volume, quote_volume, number_of_trades, taker_buy_base_volume FROM tb"""


def split_table(src_dir: str, name: str, parts: int, dst_dir: str) -> str:
    """Copy one table into ``parts`` files under <dst>/<name>.parquet/, in
    row order, to play the role of successive arrivals."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


@pytest.fixture()
def scratch():
    d = tempfile.mkdtemp(prefix="barwise-stream-")
    yield d
    shutil.rmtree(d, ignore_errors=True)


def test_trade_bars_stream_matches_batch_definition(spark, sf001, scratch):
    job = TradeBarStream(spark, os.path.join(scratch, "out"))
    job.run(sf001)
    check_against_sql(job.bars(), sf001, TRADE_BARS_QUERY, ["coin", "ts"])


def test_trade_bars_stream_in_batches_and_after_restart(spark, sf001, scratch):
    src = os.path.join(scratch, "src")
    split_table(sf001, "trades", 5, src)
    job = TradeBarStream(spark, os.path.join(scratch, "out"))
    # first run sees three files, one per trigger
    os.rename(os.path.join(src, "trades.parquet", "part-003.parquet"), os.path.join(scratch, "held-3"))
    os.rename(os.path.join(src, "trades.parquet", "part-004.parquet"), os.path.join(scratch, "held-4"))
    job.run(src, files_per_trigger=1)
    # the rest arrives later; the restart resumes from the checkpoint
    os.rename(os.path.join(scratch, "held-3"), os.path.join(src, "trades.parquet", "part-003.parquet"))
    os.rename(os.path.join(scratch, "held-4"), os.path.join(src, "trades.parquet", "part-004.parquet"))
    job.run(src, files_per_trigger=1)
    check_against_sql(job.bars(), sf001, TRADE_BARS_QUERY, ["coin", "ts"])


def test_trade_batch_replay_is_idempotent(spark, sf001, scratch):
    job = TradeBarStream(spark, os.path.join(scratch, "out"))
    batch = spark.read.parquet(os.path.join(sf001, "trades.parquet"))
    job.process(batch, 0)
    job.process(batch, 0)
    check_against_sql(job.bars(), sf001, TRADE_BARS_QUERY, ["coin", "ts"])


def test_kline_upsert_stream_equals_ingest(spark, odd, scratch):
    src = os.path.join(scratch, "src")
    split_table(odd, "klines", 4, src)
    job = KlineUpsertStream(spark, os.path.join(scratch, "out"))
    job.run(src, files_per_trigger=1)
    # a restart with nothing new changes nothing
    job.run(src, files_per_trigger=1)
    check_against_sql(job.clean_bars(), odd, P.INGEST_KLINES_SQL, ["coin", "ts"])


def test_live_signals_across_days_with_late_prints(spark, scratch):
    """Made-up prints over three days, delivered as three daily files and a
    late file for the first day; streamed file by file, the signals equal a
    single run over all files."""
    import datetime as dt

    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(21)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = []
    tid = 0
    for coin in ("AAAUSDT", "BBBUSDT"):
        price = 100.0
        for m in range(0, 3 * 1440, 7):
            price = max(1.0, price * (1 + rng.normal(scale=0.004)))
            t = start + dt.timedelta(minutes=m)
            tid += 1
            rows.append((tid, coin, price, float(rng.integers(1, 5)), None, int(t.timestamp() * 1000), bool(rng.integers(0, 2)), t))
    table = pa.table(
        {
            "trade_id": [r[0] for r in rows], "coin": [r[1] for r in rows], "price": [r[2] for r in rows],
            "qty": [r[3] for r in rows], "quote_qty": pa.array([None] * len(rows), pa.float64()),
            "trade_time": [r[5] for r in rows], "is_buyer_maker": [r[6] for r in rows],
            "received_at": pa.array([r[7] for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    day = (np.array([r[5] for r in rows]) - int(start.timestamp() * 1000)) // 86_400_000
    late = (day == 0) & (np.arange(len(rows)) % 5 == 0)
    src = os.path.join(scratch, "src")
    folder = os.path.join(src, "trades.parquet")
    os.makedirs(folder)
    for d in range(3):
        pq.write_table(table.filter(pa.array((day == d) & ~late)), os.path.join(folder, f"part-{d}.parquet"))
    pq.write_table(table.filter(pa.array(late)), os.path.join(folder, "part-9-late.parquet"))
    both = os.path.join(scratch, "all")
    os.makedirs(os.path.join(both, "trades.parquet"))
    pq.write_table(table, os.path.join(both, "trades.parquet", "all.parquet"))
    # A rule set made up for the test.
    rules = spark.createDataFrame(
        [(1, "up", "close > open", "close < open * 0.999", "close", dt.datetime(2026, 1, 1))],
        "strategy_id long, name string, enter_query string, exit_query string, price_col string, updated_at timestamp",
    )
    many = TradeBarStream(spark, os.path.join(scratch, "many"), rules_loader=lambda: rules)
    many.run(src, files_per_trigger=1)
    one = TradeBarStream(spark, os.path.join(scratch, "one"), rules_loader=lambda: rules)
    one.run(both)
    got = many.signals().toPandas()
    want = one.signals().toPandas()
    assert len(want) > 1000
    assert_frames_match(got, want, ["strategy_id", "coin", "ts"])


def test_more_prints_take_more_tasks(spark, sf0001, scratch, monkeypatch):
    from barwise.streaming import trade_bars

    used = []
    build = trade_bars.bar_ops.trade_minute_bars
    monkeypatch.setattr(trade_bars, "PRINTS_A_TASK", 100)
    monkeypatch.setattr(trade_bars.bar_ops, "trade_minute_bars", lambda prints, *tasks: used.append((prints.count(), *tasks)) or build(prints, *tasks))
    job = TradeBarStream(spark, os.path.join(scratch, "out"))
    job.process(spark.read.parquet(os.path.join(sf0001, "trades.parquet")), 0)
    (prints, tasks), = used
    assert tasks == -(-prints // 100) > 8
    check_against_sql(job.bars(), sf0001, TRADE_BARS_QUERY, ["coin", "ts"])
