"""Streaming jobs: same rows as the batch jobs, whatever the batch split, order or restarts."""

import shutil
import time

import pyarrow.parquet as pq
import pytest
from sparkglm.sources import ingest
from sparkglm.streaming import feeds


def _split(src_dir, dst_dir, table, order_col, parts, reverse=False):
    t = pq.read_table(f"{src_dir}/{table}.parquet").sort_by(order_col)
    n = t.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    chunks = [t.slice(cuts[i], cuts[i + 1] - cuts[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    out = dst_dir / f"{table}.parquet"
    out.mkdir(parents=True)
    return out, chunks


def _write(out, chunks, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], out / f"part-{i:04d}.parquet")
        # Distinct modification times keep the file source's arrival order.
        time.sleep(0.05)


def _rows(df, key):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=lambda r: repr(r))


def test_survey_counts_count_repeats_once(spark, odd_dir, tmp_path):
    src = tmp_path / "src"
    out, chunks = _split(odd_dir, src, "survey_responses", "received_at", 3)
    work = str(tmp_path / "work")
    _write(out, chunks, 0, 3)
    feeds.survey_wave_stream(spark, str(src), work, max_files_per_trigger=1)
    got = {(r["wave"], r["region"]): r["n_interviews"] for r in feeds.current_survey_wave_counts(spark, work).collect()}
    raw = pq.read_table(f"{odd_dir}/survey_responses.parquet").to_pandas()
    want = raw.drop_duplicates("response_id").groupby(["wave", "region"], dropna=False).size().to_dict()
    assert {k: v for k, v in got.items()} == {k: v for k, v in want.items()}
