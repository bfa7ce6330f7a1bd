import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.routing import MESSAGE_SCHEMA, TaggedRecords, RecordRouter


def route_by_first_value(n_destinations, fan_out):
    return RecordRouter(
        lambda records: records.values[:, 0], n_destinations, 2, fan_out
    )


def as_rows(records):
    return np.column_stack(records).tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3) | st.integers(0, 2**60),
            st.integers(0, 9),
            st.integers(0, 2**62),
        )
    )
)
def test_message_round_trip_preserves_record_order_per_destination(rows):
    router = route_by_first_value(10, 16)
    data = np.array(rows, np.int64).reshape(-1, 3)
    messages = pa.record_batch(router.post(TaggedRecords(data[:, 0], data[:, 1:])))
    assert messages["destination"].to_pylist() == sorted({row[1] for row in rows})
    assert as_rows(router.read(messages)) == sorted(
        map(list, rows), key=lambda row: row[1]
    )


@pytest.mark.parametrize("n_destinations, n_hops", [(1, 1), (8, 1), (9, 2), (500, 3)])
def test_delivers_each_record_exactly_once_with_bounded_fan_out(
    spark, n_destinations, n_hops
):
    router = route_by_first_value(n_destinations, 8)
    record_ids = np.arange(3000)
    sent_records = TaggedRecords(
        record_ids // 7, np.column_stack([record_ids * 31 % n_destinations, record_ids])
    )
    sent_messages = pa.table(router.post(sent_records))
    assert len(router.group_sizes) == n_hops and len(sent_messages) <= router.fan_out

    rows = [tuple(message.values()) for message in sent_messages.to_pylist()]
    (messages,) = (
        router.relay(spark.createDataFrame(rows, MESSAGE_SCHEMA))
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    assert sorted(as_rows(router.read(messages))) == sorted(as_rows(sent_records))
    for i, destination in enumerate(messages["destination"].to_pylist()):
        assert set(router.read(messages.slice(i, 1)).values[:, 0]) == {destination}
