"""Questions answered from the warehouse.

Every report is a function of a session and a source, which is a location or an open
:class:`~lendlake.Warehouse`. It returns unsorted rows with numbers as numbers; see
:mod:`lendlake.reports.presentation` for the order and notation in which people read them.

Some standard reports have a long-standing quirk that their readers rely on, such as counting a loan once per
snapshot. They keep it, and a twin named ``…_corrected`` answers the question that the title asks.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from lendlake.reports import (
    audits,
    behaviour,
    estimates,
    portfolio,
    profitability,
    risk,
    vintages,
)

Report = Callable[..., DataFrame]


def _index_by_name(*reports: Report) -> dict[str, Report]:
    return {report.__name__: report for report in reports}
