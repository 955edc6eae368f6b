"""Cell KPI formulas. Each returns the four measures for one period as a ``withColumns`` mapping.

``vol`` is downlink volume in Mbit, ``thrput`` is throughput in Mbit/s, ``ccusers`` is peak
concurrent users and ``user_thrput`` is per-user throughput in Mbit/s.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from towerline.functions.columns import ColumnOrName, as_column
from towerline.functions.numbers import (
    KILO,
    MEGA,
    or_zero,
    row_reduce,
    safe_ratio,
    scale_rate,
)

MEASURES = ("vol", "thrput", "ccusers", "user_thrput")
QCI_VOLUMES = tuple(f"ip_tput_vol_dl_qci_{qci}" for qci in range(1, 10))

BITS_PER_BYTE = 8
HSDPA_INTERVALS_PER_SECOND = 500

Measures = dict[str, Column]


def _build_measures(vol: Column, users: Column, period_minutes: int) -> Measures:
    thrput = vol / (period_minutes * 60)
    return dict(
        zip(MEASURES, (vol, thrput, users, safe_ratio(thrput, users)), strict=True)
    )


def kpi_lte_bits(
    bits: ColumnOrName, users: ColumnOrName, period_minutes: int, fill_users: bool
) -> Measures:
    """Compute 4G measures from downlink bits and peak users (null as 0 if ``fill_users``)."""
    users = or_zero(users) if fill_users else as_column(users)
    return _build_measures(scale_rate(bits, MEGA), users, period_minutes)


def kpi_nr(
    kilobits: ColumnOrName, users: ColumnOrName, period_minutes: int
) -> Measures:
    """Compute 5G measures from downlink kilobits and peak users."""
    return _build_measures(scale_rate(kilobits, KILO), or_zero(users), period_minutes)


def kpi_lte_qci() -> Measures:
    """Compute hourly 4G measures from the database feed's volumes per QoS class (QCI)."""
    vol = scale_rate(row_reduce(QCI_VOLUMES, "sum"), MEGA)
    return _build_measures(vol, or_zero("rrc_connected_ue_max"), 60)


def kpi_hsdpa() -> Measures:
    """Compute hourly 3G measures. User throughput is data sent divided by time with data queued."""
    multi_carrier = F.col("mc_hsdpa_orig_data_pri") + F.col("mc_hsdpa_orig_data_sec")
    vol = scale_rate(
        F.col("received_hs_macd_bits") + BITS_PER_BYTE * multi_carrier, KILO
    )
    scaled_data_sent = F.col("hsdpa_orig_data") * (
        BITS_PER_BYTE * HSDPA_INTERVALS_PER_SECOND / KILO
    )
    return {
        **_build_measures(vol, F.col("max_hsdpa_users_in_cell"), 60),
        "user_thrput": safe_ratio(scaled_data_sent, "hsdpa_buff_with_data_per_tti"),
    }
