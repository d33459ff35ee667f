"""Schema definitions for the input and warehouse tables.

All timestamps are timezone-naive UTC. Warehouse columns keep the Spanish names that downstream
consumers query: ``nodo_id`` is the node ID, ``fecha_origen`` the sample time, ``fecha_creacion``
the load time, ``estatus`` a node's availability as an integer and ``fecha_movimiento`` the time
that status was logged.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()

LOAD_TIME_COLUMN = "fecha_creacion"


def build_schema(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from ``(data type, whitespace-separated column names)`` pairs."""
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


def columns_of_type(schema: StructType, dtype: DataType) -> list[str]:
    """Return the names of the columns with the given data type, in schema order."""
    return [field.name for field in schema if field.dataType == dtype]


_TRAFFIC_MEASURES = """
    in_avg_bps in_min_bps in_max_bps in_total_bytes in_total_pkts
    in_avg_unicast_pkts in_min_unicast_pkts in_max_unicast_pkts
    in_avg_multicast_pkts in_min_multicast_pkts in_max_multicast_pkts
    out_avg_bps out_min_bps out_max_bps out_total_bytes out_total_pkts
    out_avg_unicast_pkts out_min_unicast_pkts out_max_unicast_pkts
    out_avg_multicast_pkts out_min_multicast_pkts out_max_multicast_pkts
    weight
"""
_IMPACT_MINUTES = (
    "tiempo_afectacion_minutos tiempo_afectacion_atribuible tiempo_afectacion_concil"
)
_LEAD_TEXT_FIELDS = "nombre correo canal comentario"
_LEAD_NUMBER_FIELDS = """
    status celular_contacto num_alt_contacto cp telefono_entrega_sim_1 telefono_entrega_sim_2
    portabilidad_dn_actual portabilidad_dn_temporal portabilidad_nip_portabilidad num_nomina
"""

STATUS_LOG = build_schema((LONG, "nodo_id estatus"), (TIME, "fecha_movimiento"))

INPUT_SCHEMAS = {
    "cpu_samples": build_schema(
        (LONG, "node_id"),
        (TIME, "sample_ts"),
        (DOUBLE, "min_load max_load avg_load total_memory"),
        (
            DOUBLE,
            "min_memory_used max_memory_used avg_memory_used percent_memory_used weight",
        ),
    ),
    "response_samples": build_schema(
        (LONG, "node_id"),
        (TIME, "sample_ts"),
        (DOUBLE, "min_response_time max_response_time avg_response_time"),
        (DOUBLE, "percent_loss availability weight"),
    ),
    "traffic_samples": build_schema(
        (LONG, "interface_id"),
        (TIME, "sample_ts"),
        (LONG, "node_id"),
        (DOUBLE, _TRAFFIC_MEASURES),
    ),
    "error_samples": build_schema(
        (LONG, "node_id"),
        (TIME, "sample_ts"),
        (LONG, "interface_id"),
        (DOUBLE, "in_discards in_errors out_discards out_errors"),
        (DOUBLE, "late_collisions crc_align_errors weight"),
    ),
    "node_properties": build_schema((LONG, "node_id"), (TEXT, "customer_name")),
    "node_catalog": build_schema((LONG, "node_id"), (INT, "site_code")),
    "interface_catalog": build_schema((LONG, "interface_id node_id")),
    "status_log": STATUS_LOG,
    "help_desk": build_schema(
        (TEXT, "incident_number organization submitter responsibility assignee"),
        (TEXT, "detailed_description resolution"),
        (LONG, "submit_date closed_date"),
        (INT, "status priority impact"),
        (TEXT, "resolution_category resolution_category_tier_2"),
        (DOUBLE, _IMPACT_MINUTES),
        (LONG, "last_modified_date"),
    ),
    "leads": build_schema(
        (LONG, "lead_id"), (TEXT, _LEAD_TEXT_FIELDS), (TEXT, _LEAD_NUMBER_FIELDS)
    ),
    "lead_extract": build_schema((LONG, "line_id"), (TEXT, "line_text")),
    "account_master": build_schema((TEXT, "num_cliente"), (LONG, "lead_id")),
}

CPU_HISTORY = build_schema(
    (LONG, "nodo_id"),
    (TIME, "fecha_origen"),
    (LONG, "min_load max_load avg_load_cpu total_memory"),
    (
        DOUBLE,
        "min_memory_used max_memory_used avg_memory_used porcent_memory_used weight",
    ),
    (TIME, LOAD_TIME_COLUMN),
)

RESPONSE_HISTORY = build_schema(
    (LONG, "nodo_id"),
    (TIME, "fecha_origen fecha_origen_cpu"),
    (LONG, "min_response_time max_response_time avg_response_time porcent_loss"),
    (DOUBLE, "availability"),
    (LONG, "min_load max_load avg_load_cpu total_memory"),
    (
        DOUBLE,
        "min_memory_used max_memory_used avg_memory_used porcent_memory_used weight",
    ),
    (TIME, LOAD_TIME_COLUMN),
)

TRAFFIC_HISTORY = build_schema(
    (LONG, "interface_id"),
    (TIME, "fecha_origen"),
    (LONG, "nodo_id"),
    (DOUBLE, _TRAFFIC_MEASURES),
    (TIME, LOAD_TIME_COLUMN),
)

ERRORS_HISTORY = build_schema(
    (LONG, "nodo_id"),
    (TIME, "fecha_origen"),
    (LONG, "interface_id"),
    (DOUBLE, "in_discards in_errors out_discards out_errors"),
    (DOUBLE, "late_collisions crca_lign_errors weight"),
    (TIME, LOAD_TIME_COLUMN),
)

TICKETS = build_schema(
    (TEXT, "usuarioreporta numreportesoc numreporteproveedor responsable ingasignado"),
    (TEXT, "detalle actividad"),
    (TIME, "fc_fechacreacion"),
    (INT, "status prioridad severidad"),
    (TEXT, "descripcion"),
    (INT, "boafectacion boatribuible ticketstatus_id tipofalla_id"),
    (INT, "tiporequerimiento_id tickettipo_id criticidadticket_id"),
    (LONG, "sitio_id"),
    (TEXT, "fc_inicioticket fc_finticket"),
    (DOUBLE, "duracion"),
    (LONG, _IMPACT_MINUTES),
)

CLEAN_LEADS = build_schema(
    (LONG, "lead_id"), (TEXT, _LEAD_TEXT_FIELDS), (LONG, _LEAD_NUMBER_FIELDS)
)
LEAD_NUMBER_COLUMNS = tuple(_LEAD_NUMBER_FIELDS.split())
