"""Default parameters of the break-even analysis, overridable per call."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Params:
    """Parameters of the lead extract and the analysis built on it.

    ``sale_start``/``sale_end`` bound the lead sale time, both inclusive; the end
    is midnight, so sales later on the end day fall outside the window.
    ``as_of`` is the time at which a first instalment counts as overdue.
    ``moic`` is the required money multiple on lead cost. ``last_month``, if given,
    ends the analysed months; lead costs are ranked over all months all the same.
    """

    sale_start: dt.datetime = dt.datetime(2024, 5, 1)
    sale_end: dt.datetime = dt.datetime(2025, 5, 30)
    as_of: dt.datetime = dt.datetime(2025, 6, 1)
    segment: str = "vip_peak"
    moic: float = 1.4
    last_month: dt.date | None = None
    deciles: int = 10
    min_model_rows: int = 5
    ridge_alphas: tuple[float, ...] = field(
        default_factory=lambda: tuple(10.0 ** (-3 + k / 2) for k in range(13)))

    def with_(self, **kw) -> "Params":
        return replace(self, **kw)


DEFAULT = Params()
