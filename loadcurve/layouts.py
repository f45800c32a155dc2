"""Record layouts of the three curve kinds.

A layout is data: the marker that identifies the kind, where the measure code
and the 96 readings sit, and how codes decode to measure labels. Adding a kind
means adding a layout, not new logic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

READINGS_PER_CURVE = 96
SLOT_MINUTES = 15
# Records with fewer fields than this are rejected before any layout applies.
MIN_FIELDS = 96


@dataclass(frozen=True)
class CurveLayout:
    kind: str
    marker: str          # case-sensitive text found anywhere in the record
    code_field: int      # 0-based field holding the measure code
    first_reading: int   # 0-based field of reading 0
    table: str           # the metering database's curve table for this kind
    code_column: str     # that table's column with the curve's code
    codes: dict[str, str] = field(default_factory=dict)  # code text -> measure label
    # 0-based header field holding the curve's own collection date (yyyy-MM-dd).
    # The ingest does not read it; only the record-day backfill does.
    date_field: int = 3

    @property
    def fields_needed(self) -> int:
        return self.first_reading + READINGS_PER_CURVE


# Power curve codes 1..8 and their measure labels.
POWER_CODES = {"1": "A", "2": "AA", "3": "AB", "4": "AC",
               "5": "PAP", "6": "PRP", "7": "RAP", "8": "RRP"}
# Voltage phase codes 0..3 and their labels.
VOLTAGE_CODES = {"0": "U0", "1": "UA", "2": "UB", "3": "UC"}

# Markers in the order they are tried; the first one found wins.
LAYOUTS: tuple[CurveLayout, ...] = (
    CurveLayout("power", "E_MP_CURPHASE_CURVE", 5, 10, "power_curve_days", "data_type", POWER_CODES, 2),
    CurveLayout("voltage", "e_mp_vol_curve1", 2, 7, "voltage_curve_days", "phase_flag", VOLTAGE_CODES, 3),
    # Current curves share the voltage layout; their codes pass through.
    CurveLayout("current", "e_mp_cur_curve1", 2, 7, "current_curve_days", "phase_flag", {}, 3),
)

KINDS = tuple(layout.kind for layout in LAYOUTS)


def layout_for(kind: str) -> CurveLayout:
    for layout in LAYOUTS:
        if layout.kind == kind:
            return layout
    raise KeyError(kind)


# Reject reasons, in the order they are tested; a record takes the first.
REJECT_REASONS = ("empty", "too_short", "unknown_kind", "bad_id", "truncated", "unmatched")
ACCEPTED = "accepted"

DEFAULT_FAMILY = "data"
