"""The vehicle lifecycle state machine, compiled to Column expressions.

Matching is exact: case and surrounding spaces matter, so ``TRIP_END`` or
``"trip_end "`` is an unknown type and puts the vehicle in ``error_state``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_STATE = "error_state"

# Event type -> the state it puts the vehicle in.
EVENT_STATES = {
    "trip_end": "available",
    "provider_drop_off": "available",
    "service_start": "available",
    "cancel_reservation": "available",
    "service_end": "unavailable",
    "reserve": "reserved",
    "trip_enter": "trip",
    "trip_start": "trip",
    "provider_pick_up": "removed",
    "register": "removed",
    "trip_leave": "elsewhere",
    "deregister": "inactive",
}

# State -> event types allowed to follow it.  The allowed successors depend
# only on the state of the current event; error_state allows nothing.
ALLOWED_NEXT = {
    "available": ["deregister", "service_end", "provider_pick_up", "trip_start", "reserve"],
    "unavailable": ["deregister", "service_start", "provider_pick_up"],
    "reserved": ["cancel_reservation", "trip_start"],
    "trip": ["trip_end", "trip_leave"],
    "removed": ["deregister", "provider_drop_off", "trip_enter"],
    "elsewhere": ["deregister", "provider_pick_up", "trip_enter", "provider_drop_off"],
    "inactive": ["register"],
}

# Trip event types whose storage delay is reported, as the original report
# lists them (its third entry is misspelt, so trip_enter is never reported).
LATENCY_TRIP_EVENT_TYPES = ["trip_start", "trip_end", "tri_enter", "trip_leave"]

# The same list with the spelling corrected.
LATENCY_TRIP_EVENT_TYPES_CORRECTED = ["trip_start", "trip_end", "trip_enter", "trip_leave"]

# Event types that begin a trip in the area: a trip starts, or enters it.
TRIP_START_EVENT_TYPES = ["trip_start", "trip_enter"]

# Event types that finish a trip in the area: a trip ends, or leaves it.
TRIP_FINISH_EVENT_TYPES = ["trip_end", "trip_leave"]


@dataclass(frozen=True)
class Lifecycle:
    """Event-to-state map and allowed successors; the defaults are the fleet rules."""

    event_states: dict[str, str] = field(default_factory=lambda: dict(EVENT_STATES))
    allowed_next: dict[str, list[str]] = field(
        default_factory=lambda: {k: list(v) for k, v in ALLOWED_NEXT.items()}
    )
    error_state: str = ERROR_STATE

    def types_of(self, state: str) -> list[str]:
        return [t for t, s in self.event_states.items() if s == state]

    def states(self) -> list[str]:
        seen: list[str] = []
        for s in self.event_states.values():
            if s not in seen:
                seen.append(s)
        return seen

    def state_of(self, event_type: Column) -> Column:
        """State an event of ``event_type`` puts the vehicle in."""
        expr = None
        for state in self.states():
            cond = event_type.isin(self.types_of(state))
            expr = F.when(cond, F.lit(state)) if expr is None else expr.when(cond, F.lit(state))
        return expr.otherwise(F.lit(self.error_state))

    def is_valid(self, this_type: Column, next_type: Column) -> Column:
        """1 when ``next_type`` may follow ``this_type``, else 0 (also for NULLs)."""
        expr = None
        for state in self.states():
            allowed = self.allowed_next.get(state, [])
            if not allowed:
                continue
            cond = this_type.isin(self.types_of(state)) & next_type.isin(allowed)
            expr = F.when(cond, F.lit(1)) if expr is None else expr.when(cond, F.lit(1))
        if expr is None:
            return F.lit(0)
        return expr.otherwise(F.lit(0))

    def missing_steps(self) -> dict[tuple[str, str], int]:
        """By (state, next event type): how many events must come in between to make it allowed.

        Pairs that no sequence of events connects are left out.
        """
        found = {}
        for state in self.states():
            steps, reached = 0, {state}
            while reached:
                following = {t for s in reached for t in self.allowed_next.get(s, []) if (state, t) not in found}
                found |= {(state, t): steps for t in following}
                reached = {self.event_states[t] for t in following if t in self.event_states}
                steps += 1
        return found

    def valid_pairs(self) -> list[tuple[str, str]]:
        """Every allowed (event type, next event type) pair among known types."""
        return [
            (t, n)
            for t, s in self.event_states.items()
            for n in self.event_states
            if n in self.allowed_next.get(s, [])
        ]


FLEET_LIFECYCLE = Lifecycle()
