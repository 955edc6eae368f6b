"""Schemas of the raw feeds, as Spark DDL strings."""

from towerline.functions.kpi import QCI_VOLUMES

# Database counters retained in the merged table, in 3G, 4G, 5G order.
KNOWN_COUNTERS = (
    "received_hs_macd_bits",
    "mc_hsdpa_orig_data_pri",
    "mc_hsdpa_orig_data_sec",
    "hsdpa_orig_data",
    "hsdpa_buff_with_data_per_tti",
    "max_hsdpa_users_in_cell",
    *QCI_VOLUMES,
    "rrc_connected_ue_max",
    "dl_prb_util_tti_mean",
    "dl_mac_sdu_vol_dtch",
    "peak_number_of_nsa_users",
)

# A decoded session message. Wire field numbers follow this order, from 1 at each nesting level.
SESSION_RECORD_SCHEMA = """
    segment_start_time bigint, segment_end_time bigint, imsi string, lte_start_cell_name string,
    minutes_of_use double, longitude double, latitude double,
    nr_cells array<struct<nr_cell_label: string, median_average_rsrp: double, duration_ms: bigint>>,
    nr_erab array<struct<
        nr_uplink_volume_bytes: bigint, nr_downlink_volume_bytes: bigint,
        nr_average_uplink_throughput: double, nr_average_downlink_throughput: double,
        lte_average_uplink_throughput: double, lte_average_downlink_throughput: double,
        overall_average_uplink_throughput: double, overall_average_downlink_throughput: double>>
"""

_MESSAGE_ENVELOPE_SCHEMA = (
    "broker_id string, msg_offset bigint, received_at timestamp_ntz"
)

TABLE_SCHEMAS = {
    "counter_dictionary": "table_id string, counter_id string, counter_name string",
    "counter_rows": """
        file_name string, landed_at timestamp_ntz, result_time string, granularity_period string,
        object_name string, reliability string,
        readings array<struct<counter_id: string, reading: string>>
    """,
    "landed_files": "file_name string, landed_at timestamp_ntz, file_bytes binary",
    "network_objects": """
        co_gid bigint, snapshot_date date, db_instance int, co_dn string, co_name string
    """,
    "db_counters": f"""
        source_table string, db_instance int, period_start_time string,
        wcel_id bigint, lncel_id bigint, nrcel_gid bigint,
        {", ".join(f"{counter} double" for counter in KNOWN_COUNTERS)}, ho_attempts double
    """,
    "cell_kpi_history": """
        feed string, file_date date, site string, cell string, tech string, enodeid bigint,
        period_start_time timestamp_ntz,
        vol double, thrput double, ccusers double, user_thrput double
    """,
    "link_traffic": """
        devif bigint, file_date date, sample_time string, input_bps double, output_bps double,
        devname string, ifname string, ifalias string,
        ifspeed bigint, ifadmin int, ifoper int, iftype int
    """,
    "link_catalog": """
        file_name string, empresa string,
        instancia_0 string, instancia_1 string, instancia_2 string,
        localidad_a string, extremo_a string, pta_a string,
        localidad_b string, extremo_b string, pta_b string,
        descripcion string, capacidad double, devif bigint
    """,
    "interface_snapshots": """
        devif bigint, snapshot_date date, operador string,
        devname string, ifname string, ifalias string, ifadmin int, ifoper int
    """,
    "latency_rows": """
        file_name string, date_text string, time_text string, enodeb_name string,
        sender_index string, max_rtt string, min_rtt string, mean_rtt string,
        rx_packets string, tx_packets string
    """,
    "session_records": f"{_MESSAGE_ENVELOPE_SCHEMA}, {SESSION_RECORD_SCHEMA}",
    "session_messages": f"{_MESSAGE_ENVELOPE_SCHEMA}, payload binary",
}
