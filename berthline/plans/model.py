"""The derived tables of the port-call model, composed lazily from landed rows.

``PortCallModel`` wires the operators together in the model's fixed order:

    landed -> positions -> vessels -> tracks -> conflicts
                                        \\-> port positions -> sessions -> visits -> calls

Each property builds its DataFrame once per model object; nothing runs
until an action. Within one plan Spark reuses identical exchanges, so a
query touching several tables reads the feed once per distinct subplan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from berthline.operators.calls import build_port_calls
from berthline.operators.cleaning import clean_positions
from berthline.operators.spatial import match_ports, near_ports, port_boxes
from berthline.operators.tracks import (
    identity_conflicts,
    position_tracks,
    trusted_pings,
    vessel_profiles,
)
from berthline.operators.visits import data_window, port_visits, visit_sessions
from berthline.params import DEFAULT_RULES, Rules
from berthline.session import saved
from berthline.sources.feed import FEED_COLUMNS, decode_points

# Names under which the seven derived tables are saved.
TABLE_NAMES = ("positions", "vessels", "tracks", "conflicts", "port_positions", "visits", "calls")


def near_port_rows(feed: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Feed rows inside any port's ingest box, all feed columns unchanged, with ``lon`` and ``lat``."""
    return near_ports(decode_points(feed), port_boxes(ports, rules.ingest_buffer_km), rules=rules)


def landed_rows(feed: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Feed rows inside any port's ingest box, with the feed's columns alone."""
    return near_port_rows(feed, ports, rules).select(*FEED_COLUMNS)


class PortCallModel:
    """Derived tables over one set of landed rows and ports."""

    def __init__(
        self, landed: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES, materialize: bool = False
    ):
        self.landed = landed
        self.ports = ports
        self.rules = rules
        self.materialize = materialize

    def _shared(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` as input to later tables: saved once when materialising.

        Positions, vessels and tracks feed several later tables; written
        once to the shared folder, a query over many tables scans and
        shuffles the feed once instead of once per use.
        """
        return saved(df, name) if self.materialize else df

    @classmethod
    def from_feed(
        cls, feed: DataFrame, ports: DataFrame, rules: Rules = DEFAULT_RULES, materialize: bool = False
    ) -> "PortCallModel":
        """Model over the feed rows that landing would keep."""
        return cls(near_port_rows(feed, ports, rules), ports, rules, materialize)

    @classmethod
    def from_positions(
        cls,
        positions: DataFrame,
        ports: DataFrame,
        window: DataFrame | None = None,
        rules: Rules = DEFAULT_RULES,
    ) -> "PortCallModel":
        """Model over already cleaned positions.

        ``window`` overrides the data window (``data_start``, ``data_end``)
        when the positions are a subset of the data, as in incremental
        rebuilds of a few vessels.
        """
        model = cls(None, ports, rules)
        model.__dict__["_positions"] = positions
        if window is not None:
            model.__dict__["window"] = window
        return model

    # Positions, vessels and tracks are the saved tables once a later one needed them.

    @property
    def positions(self) -> DataFrame:
        return self.__dict__.get("_positions_in", self._positions)

    @property
    def vessels(self) -> DataFrame:
        return self.__dict__.get("_vessels_in", self._vessels)

    @property
    def tracks(self) -> DataFrame:
        return self.__dict__.get("_tracks_in", self._tracks)

    @cached_property
    def _positions_in(self) -> DataFrame:
        return self._shared(self._positions, "positions")

    @cached_property
    def _vessels_in(self) -> DataFrame:
        return self._shared(self._vessels, "vessels")

    @cached_property
    def _tracks_in(self) -> DataFrame:
        return self._shared(self._tracks, "tracks")

    @cached_property
    def _positions(self) -> DataFrame:
        return clean_positions(self.landed, self.rules)

    @cached_property
    def _vessels(self) -> DataFrame:
        return vessel_profiles(self._positions_in)

    @cached_property
    def _tracks(self) -> DataFrame:
        return position_tracks(self._positions_in, self._vessels_in, self.rules)

    @cached_property
    def conflicts(self) -> DataFrame:
        return identity_conflicts(self._tracks_in, self.rules)

    @cached_property
    def port_positions(self) -> DataFrame:
        return match_ports(trusted_pings(self._tracks_in, self._vessels_in), self.ports, self.rules)

    @cached_property
    def window(self) -> DataFrame:
        return data_window(self._positions_in)

    @cached_property
    def sessions(self) -> DataFrame:
        return visit_sessions(self.port_positions, self.rules)

    @cached_property
    def visits(self) -> DataFrame:
        return port_visits(self.sessions, self.window, self.conflicts, self.rules)

    @cached_property
    def calls(self) -> DataFrame:
        return build_port_calls(self.visits, self._vessels_in, self.ports, self.rules)

    def table(self, name: str) -> DataFrame:
        """One of the seven derived tables by its saved name."""
        if name not in TABLE_NAMES:
            raise KeyError(name)
        return getattr(self, name)
