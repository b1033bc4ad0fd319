"""Streaming jobs: files arriving over several runs give the batch result,
and a rerun with no new files changes nothing."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from compare import assert_same
from rectiflow.plans import draws, shared, tensor_cells, tensor_rows, tensor_slices
from rectiflow.session import stream_dir
from rectiflow.streaming import jobs


def _split(source, folder, name, parts, reverse=False):
    """Write table ``name`` as ``parts`` files, in file order or reversed."""
    table = pq.read_table(f"{source}/{name}.parquet")
    step = -(-table.num_rows // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    return [(f"{folder}/{name}-{i}.parquet", chunk) for i, chunk in enumerate(chunks)]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _arrive_in_runs(source, tmp_path, name, job, spark, reverse=False):
    folder = tmp_path / "in"
    folder.mkdir(parents=True)
    for other in ("tensors",):
        shutil.copy(f"{source}/{other}.parquet", folder / f"{other}.parquet")
    files = _split(source, str(folder), name, 3, reverse)
    result = None
    for path, chunk in files:
        pq.write_table(chunk, path)
        result = job(spark, str(folder))
    rerun = job(spark, str(folder))
    return result, rerun, str(folder)


STREAMS = [
    (jobs.relu_tensor_stream, tensor_rows.relu_tensor_rows, "tensor_rows"),
    (jobs.relu_tensor_cells_stream, tensor_cells.relu_tensor_cells, "tensor_cells"),
    (jobs.relu_tensor_slices_stream, tensor_slices.relu_tensor_slices, "tensor_slices"),
    (jobs.relu_embeddings_stream, shared.relu_embeddings, "embeddings"),
    (jobs.relu_tensor_rows_upsert, tensor_rows.relu_tensor_rows_latest, "tensor_rows"),
    (jobs.activation_sparsity_stream, tensor_rows.activation_sparsity, "tensor_rows"),
    (jobs.dead_units_stream, tensor_rows.dead_units, "tensor_rows"),
]


@pytest.mark.parametrize("stream, batch, name", STREAMS, ids=[s.__name__ for s, _, _ in STREAMS])
def test_stream_in_runs_equals_batch(spark, odd, tmp_path, stream, batch, name):
    result, rerun, folder = _arrive_in_runs(odd, tmp_path, name, stream, spark,
                                            reverse=stream in (jobs.relu_tensor_rows_upsert,
                                                               jobs.dead_units_stream))
    expected = batch(spark, odd)
    assert _same(result, expected)
    assert _same(rerun, expected)


def test_request_stream(spark, odd, tmp_path):
    result, rerun, _ = _arrive_in_runs(odd, tmp_path, "draw_requests", jobs.random_normal_stream, spark)
    assert _same(result, rerun)
    batch = draws.random_normal_matrix(spark, odd)
    given = [r["request_id"] for r in pq.read_table(f"{odd}/draw_requests.parquet").to_pylist()
             if r["seed"] is not None]
    assert _same(result.where(result.request_id.isin(given)), batch.where(batch.request_id.isin(given)))
    assert result.count() == batch.count()
    rect, _, _ = _arrive_in_runs(odd, tmp_path / "r", "draw_requests", jobs.rectified_normal_stream, spark)
    rectified = draws.rectified_normal_matrix(spark, odd)
    assert _same(rect.where(rect.request_id.isin(given)), rectified.where(rectified.request_id.isin(given)))
    assert rect.count() == batch.count()


def test_stream_before_any_file_is_empty(spark, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    assert jobs.relu_tensor_stream(spark, str(folder)).count() == 0
    assert jobs.relu_tensor_rows_upsert(spark, str(folder)).count() == 0


@pytest.mark.parametrize("stream, batch", [(jobs.relu_tensor_rows_upsert, tensor_rows.relu_tensor_rows_latest),
                                           (jobs.activation_sparsity_stream, tensor_rows.activation_sparsity),
                                           (jobs.dead_units_stream, tensor_rows.dead_units)],
                         ids=["upsert", "sparsity", "dead_units"])
def test_backlog_in_one_file_batches(spark, odd, tmp_path, stream, batch):
    folder = tmp_path / "in"
    folder.mkdir()
    for path, chunk in _split(odd, str(folder), "tensor_rows", 3, reverse=True):
        pq.write_table(chunk, path)
    spark.conf.set("rectiflow.stream.maxFilesPerTrigger", "1")
    try:
        result = stream(spark, str(folder))
    finally:
        spark.conf.unset("rectiflow.stream.maxFilesPerTrigger")
    assert _same(result, batch(spark, odd))


@pytest.mark.parametrize("stream, batch", [(jobs.relu_tensor_stream, tensor_rows.relu_tensor_rows),
                                           (jobs.relu_tensor_rows_upsert, tensor_rows.relu_tensor_rows_latest)],
                         ids=["append", "upsert"])
def test_streams_and_batch_jobs_read_the_same_files(spark, odd, tmp_path, stream, batch):
    """A table stored as a folder of part files, and a file added to it later."""
    rows = pq.read_table(f"{odd}/tensor_rows.parquet")
    folder = tmp_path / "in"
    (folder / "tensor_rows.parquet").mkdir(parents=True)
    third = len(rows) // 3
    pq.write_table(rows.slice(0, third), folder / "tensor_rows.parquet" / "part-0.parquet")
    pq.write_table(rows.slice(third, third), folder / "tensor_rows.parquet" / "part-1.parquet")
    first = stream(spark, str(folder))
    assert first.count() > 0 and _same(first, batch(spark, str(folder)))
    pq.write_table(rows.slice(2 * third), folder / "tensor_rows-1.parquet")
    assert _same(stream(spark, str(folder)), batch(spark, odd))
    assert _same(batch(spark, str(folder)), batch(spark, odd))


def test_alerts_are_raised_once_and_corrected(spark, odd, tmp_path):
    """Files come in several runs, newest rows first; the last run repeats a batch whose
    progress was lost."""
    result, rerun, folder = _arrive_in_runs(odd, tmp_path, "tensor_rows", jobs.activation_alerts, spark, reverse=True)
    for found in (result, rerun):
        assert_same(found, odd, jobs.ACTIVATION_ALERTS_SQL)
    base = stream_dir(spark, "activation_alerts", folder)
    raised = spark.read.parquet(f"{base}/alerts")
    assert raised.count() == raised.distinct().count() and result.exceptAll(raised).count() == 0
    commits = [path for path in Path(base, "_checkpoint", "commits").iterdir() if path.name.isdigit()]
    last = max(commits, key=lambda path: int(path.name))
    last.unlink()
    Path(last.parent, f".{last.name}.crc").unlink(missing_ok=True)
    count = raised.count()
    assert_same(jobs.activation_alerts(spark, folder), odd, jobs.ACTIVATION_ALERTS_SQL)
    assert spark.read.parquet(f"{base}/alerts").count() == count
