"""Readings from raw CAN frames, by a table of signal definitions.

A frame carries an id and up to eight bytes. A definition tells which bits of which frame are a
signal, and how they become a number. All work is integer shifts on the payload taken as one
64-bit number, so frames never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64


@dataclass(frozen=True)
class SignalDefinition:
    """Where a signal lies in its frame, and what its bits mean.

    Bits are numbered from the lowest bit of the first byte. ``start`` is the signal's lowest bit;
    with ``big_endian`` it is the highest one, and the signal goes on downwards, then from the
    top of the next byte. The value is the number in the bits times ``scale``, plus ``offset``. A
    multiplexed signal is there only if the eight bits from ``selector`` on hold ``selected``.
    """

    frame_id: int
    signal: str
    start: int
    length: int
    big_endian: bool = False
    signed: bool = False
    scale: float = 1.0
    offset: float = 0.0
    selector: int | None = None
    selected: int | None = None

    def first_bit(self) -> int:
        """Bits before the signal in the payload as a number with the signal's byte order."""
        if self.big_endian:
            return self.start // 8 * 8 + 7 - self.start % 8
        return BITS - self.start - self.length

    def n_bytes(self) -> int:
        """The payload's least length."""
        last = self.first_bit() + self.length - 1 if self.big_endian else self.start + self.length - 1
        return max(last, 0 if self.selector is None else self.selector + 7) // 8 + 1


COLUMNS = ("frame_id long, signal string, start int, length int, big_endian boolean, signed boolean, scale double, "
           "offset double, selector int, selected int, first_bit int, n_bytes int")


def _number(payload: Column, big_endian: bool) -> Column:
    """The first eight bytes as a 64-bit number; absent ones are zero."""
    digits = F.rpad(F.hex(F.substring(payload, 1, 8)), 16, "0")
    if not big_endian:
        digits = F.regexp_replace(F.reverse(digits), "(.)(.)", "$2$1")
    return F.conv(digits, 16, -10).cast("long")


def matched(frames: DataFrame, definitions: Sequence[SignalDefinition]) -> DataFrame:
    """Each frame with each signal that its id defines: ``signal``, ``value`` and ``status``.

    ``status`` is ``ok``, ``unselected`` (another signal takes these bits now), ``short`` (the payload
    ends before the signal, or is NULL) or ``unknown`` (no definition has this id). Only ``ok``
    rows have a value. A definition beyond eight bytes, or an unsigned one of 64 bits, raises
    ``ValueError``. The definitions are broadcast: their number doesn't depend on the frames.
    """
    for d in definitions:
        if not (0 < d.length <= BITS - (not d.signed) and 0 <= d.first_bit() <= BITS - d.length and d.n_bytes() <= 8):
            raise ValueError(f"{d.signal} in frame {d.frame_id} doesn't fit in eight bytes")
    known = frames.sparkSession.createDataFrame([(*astuple(d), d.first_bit(), d.n_bytes()) for d in definitions], COLUMNS)
    both = frames.select("ts", "vehicle_id", "frame_id", "payload").join(F.broadcast(known), "frame_id", "left")
    both = both.withColumn("number", F.when(F.col("big_endian"), _number(F.col("payload"), True)).otherwise(
        _number(F.col("payload"), False))).withColumn("little", _number(F.col("payload"), False))
    high = "shiftleft(number, first_bit)"
    raw = F.expr(f"if(signed, shiftright({high}, {BITS} - length), shiftrightunsigned({high}, {BITS} - length))")
    status = F.when(F.col("signal").isNull(), "unknown").when(
        F.coalesce(F.octet_length("payload"), F.lit(0)) < F.col("n_bytes"), "short").when(
        F.expr("selector is not null and (shiftrightunsigned(little, selector) & 255) <> selected"), "unselected").otherwise("ok")
    return both.withColumn("status", status).select(
        "ts", "vehicle_id", "frame_id", "signal",
        F.when(F.col("status") == "ok", raw * F.col("scale") + F.col("offset")).alias("value"), "status")


def decode_frames(frames: DataFrame, definitions: Sequence[SignalDefinition]) -> DataFrame:
    """The readings in ``frames``, in the form of the CAN log: ``ts``, ``vehicle_id``, ``signal``, ``value``.

    ``frames`` has ``ts``, ``vehicle_id``, ``frame_id`` and ``payload`` (binary). Repeated frames give
    repeated readings, and a NULL vehicle stays. :func:`frame_report` counts what wasn't decoded.
    """
    return matched(frames, definitions).where("status = 'ok'").select("ts", "vehicle_id", "signal", "value")


def frame_report(frames: DataFrame, definitions: Sequence[SignalDefinition]) -> DataFrame:
    """How many times each signal of each frame id was decoded, or why not: ``n`` per ``status``."""
    return matched(frames, definitions).groupBy("frame_id", "signal", "status").agg(F.count(F.lit(1)).alias("n"))
