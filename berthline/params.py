"""Rules that shape the port-call model, gathered in one frozen dataclass.

Every operator takes a ``Rules`` so that thresholds travel together and a
run can be reproduced from one value.
"""

from __future__ import annotations

from dataclasses import dataclass

# Physical constants used by the distance and speed calculations.
EARTH_RADIUS_KM = 6371.0
KM_PER_NAUTICAL_MILE = 1.852
KM_PER_DEGREE_LAT = 111.0  # used only for the coarse ingest boxes

# Whitespace stripped from text fields: space, no-break space, ogham space
# mark, en quad through hair space, narrow no-break space, medium
# mathematical space and ideographic space. Tabs are deliberately kept.
UNICODE_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)


@dataclass(frozen=True)
class Rules:
    """Thresholds of the model and knobs of its physical plan."""

    # Vessel types in scope (cargo 70-79 and tanker 80-89), inclusive.
    scope_type_min: int = 70
    scope_type_max: int = 89
    # A gap longer than this splits a visit; also the window-edge margin.
    visit_gap_hours: float = 6.0
    # Reported speed strictly below this counts as at rest.
    at_rest_knots: float = 0.5
    # A visit becomes a port call with at least this much rest.
    min_rest_hours: float = 1.0
    # Implied speed strictly above this is physically impossible.
    max_plausible_knots: float = 60.0
    # More impossible incoming jumps than this in a day is a conflict.
    max_jumps_per_day: int = 4
    # Buffer added to each port radius for the ingest boxes.
    ingest_buffer_km: float = 10.0
    # Reported speed strictly above this is flagged as implausible.
    implausible_sog_knots: float = 50.0

    # A port silent at least this long is in an outage when this many
    # vessels reported there within the presence time before and after.
    outage_min_hours: float = 2.0
    outage_min_vessels: int = 2
    outage_presence_minutes: float = 60.0

    # Physical-plan knobs. Per-vessel windows are computed inside time
    # buckets of this width so that one busy id never lands in one task.
    track_bucket_seconds: int = 3600
    # A bucket with more raw reports of one id than this is cut further.
    max_bucket_rows: int = 1_000_000
    # Interval self-joins equi-join on buckets of this width.
    overlap_bucket_seconds: int = 86400
    # Grid resolution of the geofence join (cells per degree).
    cells_per_degree: int = 10
    # Largest lookup table (rows) that is broadcast to every task.
    max_broadcast_rows: int = 2_000_000

    @property
    def visit_gap_seconds(self) -> float:
        return self.visit_gap_hours * 3600.0


DEFAULT_RULES = Rules()
