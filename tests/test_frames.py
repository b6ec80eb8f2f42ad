"""CAN frames against a decoder that walks the payload's bits one by one."""

import datetime as dt
import random

import pytest

from drivelake.operators.frames import SignalDefinition, decode_frames, frame_report

AT = dt.datetime(2024, 3, 4)
SCHEMA = "ts timestamp_ntz, vehicle_id string, frame_id long, payload binary"


def by_bits(payload: bytes, d: SignalDefinition) -> float:
    at, raw = d.start, 0
    for k in range(d.length):
        bit = payload[at // 8] >> at % 8 & 1
        if d.big_endian:
            raw = raw << 1 | bit
            at = at + 15 if at % 8 == 0 else at - 1
        else:
            raw |= bit << k
            at += 1
    if d.signed and raw >> d.length - 1:
        raw -= 1 << d.length
    return raw * d.scale + d.offset


def test_any_bits_in_both_byte_orders(spark):
    rng, definitions = random.Random(6), []
    while len(definitions) < 150:
        big, signed, start, length = rng.random() < .5, rng.random() < .5, rng.randrange(64), rng.randint(1, 64)
        d = SignalDefinition(len(definitions), f"s{len(definitions)}", start, length, big, signed, rng.choice((1.0, 0.5)), 3.0)
        if d.first_bit() >= 0 and d.first_bit() + length <= 64 and length < 64 + signed:
            definitions.append(d)
    frames = [(AT, str(k), d.frame_id, rng.randbytes(8)) for d in definitions for k in range(3)]
    got = {(r["vehicle_id"], r["signal"]): r["value"] for r in decode_frames(spark.createDataFrame(frames, SCHEMA), definitions).collect()}
    assert got == {(f[1], d.signal): by_bits(f[3], d) for f in frames for d in definitions if d.frame_id == f[2]}


def test_frames_that_carry_no_reading_are_reported(spark):
    definitions = [SignalDefinition(1, "a", 8, 8, selector=0, selected=1), SignalDefinition(1, "b", 8, 16, selector=0, selected=2)]
    frames = spark.createDataFrame([(AT, "A", 1, b"\x01\x05"), (AT, None, 1, b"\x02\x05\x01"), (AT, None, 1, b"\x02\x05\x01"),
                                    (AT, "A", 9, b"\x01"), (AT, "A", 1, None), (AT, "A", None, b"")], SCHEMA)
    got = [tuple(r)[1:] for r in decode_frames(frames, definitions).collect()]
    assert sorted(got, key=str) == [("A", "a", 5.0), (None, "b", 261.0), (None, "b", 261.0)]
    assert {tuple(r) for r in frame_report(frames, definitions).collect()} == {
        (1, "a", "ok", 1), (1, "a", "unselected", 2), (1, "a", "short", 1), (1, "b", "ok", 2), (1, "b", "short", 2),
        (9, None, "unknown", 1), (None, None, "unknown", 1)}
    assert decode_frames(frames.limit(0), definitions).collect() == []


@pytest.mark.parametrize("start, length, big", [(60, 8, False), (0, 64, False), (56, 9, True)])
def test_signals_beyond_the_payload_are_refused(spark, start, length, big):
    with pytest.raises(ValueError):
        decode_frames(spark.createDataFrame([], SCHEMA), [SignalDefinition(1, "a", start, length, big)])
