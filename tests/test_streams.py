"""Registration streams: stop, add files, resume; the result equals the batch job."""

import os
import tempfile

import pyarrow.parquet as pq

from oracle import data_dir
from termwise.sources.tables import read_table
from termwise.streaming import registrations as streams


def split_source(root, parts):
    """Copy the registration table into several files, in file order, into a fresh folder."""
    src = tempfile.mkdtemp(prefix="run-src-")
    table = pq.read_table(os.path.join(root, "sfrstcr.parquet"))
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        files.append((os.path.join(src, f"part-{i:03d}.parquet"), table.slice(i * step, step)))
    return src, files


def test_compacting_twice_keeps_the_current_values(spark):
    root = data_dir("sf0.001")
    src, files = split_source(root, 2)
    work = tempfile.mkdtemp(prefix="run-out-")
    statuses = read_table(spark, root, "stvrsts")
    for path, part in files:
        pq.write_table(part, path)
    streams.start_credit_load(streams.registration_stream(spark, src, max_files_per_trigger=1), statuses, f"{work}/out", f"{work}/ck").awaitTermination()
    before = sorted(map(tuple, streams.read_credit_load(spark, f"{work}/out").collect()))
    streams.compact_credit_load(spark, f"{work}/out")
    streams.compact_credit_load(spark, f"{work}/out")
    assert sorted(map(tuple, streams.read_credit_load(spark, f"{work}/out").collect())) == before
