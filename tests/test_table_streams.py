"""Streams over stored tables: single files and folders of part files, late rows included."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tagreach.plans import profiles, streams


@pytest.fixture(scope="module")
def parts(data_root, tmp_path_factory):
    """The small tables as folders of part files, newest rows in the first file."""
    source = os.path.join(data_root, "sf0.001")
    folder = tmp_path_factory.mktemp("parts")
    times = {"profile_messages": "timestamp", "pv_hits": "ts", "text_lines": "ts"}
    for name in os.listdir(source):
        table = name.removesuffix(".parquet")
        if table not in times:
            shutil.copy(f"{source}/{name}", folder / name)
            continue
        rows = pq.read_table(f"{source}/{name}")
        order = pc.sort_indices(rows, sort_keys=[(times[table], "descending")])
        os.makedirs(folder / name)
        for i in range(3):
            part = order[i * len(order) // 3:(i + 1) * len(order) // 3]
            pq.write_table(rows.take(part), folder / name / f"part-{i}.parquet")
    return source, str(folder)


@pytest.mark.parametrize("job", [
    streams.stream_line_read, streams.stream_batch_word_count, streams.stream_topic_read,
    streams.stream_topic_publish, streams.stream_profile_score, streams.stream_counter_update])
def test_part_files_give_the_rows_of_a_single_file(spark, parts, job):
    one, many = (job(spark, folder) for folder in parts)
    assert one.count() > 0
    assert one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_hits_of_any_age_count(spark, parts, tmp_path):
    """A made-up hit from long before all others arrives last."""
    folder = tmp_path / "tables"
    shutil.copytree(parts[1], folder)
    hits = pq.read_table(folder / "pv_hits.parquet")
    old = pa.table({"hit_id": [10**12], "counter": ["pv:old:20200101"],
                    "ts": pa.array([1_577_836_800_000_000], hits.schema.field("ts").type)},
                   schema=hits.schema)
    pq.write_table(old, folder / "pv_hits.parquet" / "part-9.parquet")
    stream = streams.stream_counter_update(spark, str(folder))
    batch = profiles.counter_increment(spark, str(folder))
    assert stream.exceptAll(batch).isEmpty() and batch.exceptAll(stream).isEmpty()
    assert stream.where("counter = 'pv:old:20200101'").count() == 1
