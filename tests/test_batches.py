"""Python steps work on a bounded share of a batch of documents."""

import pyarrow as pa
import pytest

from sitegraph.functions import batches
from sitegraph.operators import links

BODIES = [b"a" * 4, None, b"b" * 6, b"c" * 30, b"", b"d" * 10]


def test_slices_hold_all_rows_in_order_and_few_bytes():
    batch = pa.RecordBatch.from_pydict({"body": pa.array(BODIES, pa.binary())})
    slices = [s["body"].to_pylist() for s in batches.by_size([batch, batch.slice(0, 0), batch.slice(5)], most=10)]
    assert slices == [BODIES[:3], BODIES[3:4], BODIES[4:], BODIES[5:]]


@pytest.mark.parametrize("pages", [200, 2000])
def test_links_leave_in_parts_however_many_pages_a_batch_has(pages):
    body = b"<a href=/x>" * 1000
    batch = pa.RecordBatch.from_pydict({"url": ["http://s.test/"] * pages, "body": pa.array([body] * pages, pa.binary())})
    schema = pa.schema([("url", pa.string()), ("source_site", pa.string()), ("pos", pa.int32())]
                       + [(c, pa.string()) for c in ("tag", "href", "link", "target", "target_site")])
    found = links._links_of_batches("url", "body", ["url"], schema)([batch])
    first = next(found)
    assert len(first) == 1000 * (batches.BYTES_AT_ONCE // len(body))
    assert first["target"][0].as_py() == "http://s.test/x"
