"""Extract typed columns from the payloads of the well-known datatypes.

A field or array element that is missing, null or of the wrong type becomes null, without
affecting its siblings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.json_values import with_json_struct
from baleyard.functions.times import parse_date, parse_rfc3339
from baleyard.operators.lines import LINE_KEY

_RTT_SCHEMA = """struct<
    UUID: string, Server: string, Client: string, StartTime: string,
    Samples: array<struct<RTT: double, RTTVar: double, MinRTT: double>>>"""

_RATE_SCHEMA = """struct<
    measurementUUID: string, measurementTime: string, date: string,
    clientASN: bigint, clientCountry: string, clientCity: string, latencyMs: array<double>,
    download: struct<bps: array<double>, bytes: array<bigint>>,
    upload: struct<bps: array<double>>,
    packetLoss: struct<lossRatio: double>, reachability: struct<reachable: boolean>>"""

_ROUTE_SCHEMA = """struct<Trace: struct<src: string, nodes: array<struct<
    addr: string,
    links: array<struct<Links: array<struct<
        Addr: string,
        Probes: array<struct<Replies: array<struct<RTT: double, Rx: struct<Sec: bigint>>>>>
    >>>>>>>>"""

_ANNOTATION_SCHEMA = "struct<ASN: bigint, Country: string, City: string>"


def _payload_field(path: str) -> Column:
    return F.col(f"_value.{path}")


def _with_payload_fields(
    lines: DataFrame, schema: str, columns: dict[str, Column]
) -> DataFrame:
    return (
        with_json_struct(lines, "_value", F.col("payload"), schema)
        .withColumns(columns)
        .drop("_value")
    )


def with_rtt(lines: DataFrame) -> DataFrame:
    """Add typed columns for ``rtt1`` payloads (latency measurements and their samples)."""
    columns = {
        "uuid": _payload_field("UUID"),
        "server": _payload_field("Server"),
        "client": _payload_field("Client"),
        "start_time": parse_rfc3339(_payload_field("StartTime")),
        "samples": _payload_field("Samples").cast(
            "array<struct<rtt: double, rtt_var: double, min_rtt: double>>"
        ),
    }
    return _with_payload_fields(lines, _RTT_SCHEMA, columns)


def with_rate(lines: DataFrame) -> DataFrame:
    """Add typed columns for ``rate1`` payloads (speed tests)."""
    columns = {
        "uuid": _payload_field("measurementUUID"),
        "measured_at": parse_rfc3339(_payload_field("measurementTime")),
        "test_date": parse_date(_payload_field("date")),
        "asn": _payload_field("clientASN"),
        "country": _payload_field("clientCountry"),
        "city": _payload_field("clientCity"),
        "latency_ms": _payload_field("latencyMs"),
        "download_bps": _payload_field("download.bps"),
        "download_bytes": _payload_field("download.bytes"),
        "upload_bps": _payload_field("upload.bps"),
        "loss_ratio": _payload_field("packetLoss.lossRatio"),
        "reachable": _payload_field("reachability.reachable"),
    }
    return _with_payload_fields(lines, _RATE_SCHEMA, columns)


def with_annotation(lines: DataFrame) -> DataFrame:
    """Add typed columns for ``annot1`` payloads (the ASN and location of a measurement's client)."""
    columns = {
        "asn": _payload_field("ASN"),
        "country": _payload_field("Country"),
        "city": _payload_field("City"),
    }
    return _with_payload_fields(lines, _ANNOTATION_SCHEMA, columns)


def _flatten_non_null(arrays: Column) -> Column:
    """Flatten an array of arrays, dropping nulls and preserving order."""
    return F.array_compact(F.flatten(F.array_compact(arrays)))


def route_links(lines: DataFrame) -> DataFrame:
    """Explode each ``route1`` payload into one row per link, numbered in document order."""

    def extract_hops(node: Column) -> Column:
        def build_hop(link: Column) -> Column:
            replies = _flatten_non_null(link["Probes"]["Replies"]).alias("replies")
            return F.struct(
                node["addr"].alias("near"), link["Addr"].alias("far"), replies
            )

        return F.transform(_flatten_non_null(node["links"]["Links"]), build_hop)

    hops = _flatten_non_null(F.transform(_payload_field("Trace.nodes"), extract_hops))
    return (
        with_json_struct(lines, "_value", F.col("payload"), _ROUTE_SCHEMA)
        .select(
            *LINE_KEY, _payload_field("Trace.src").alias("source"), hops.alias("hops")
        )
        .select(*LINE_KEY, "source", F.posexplode("hops").alias("link_no", "hop"))
        .select(
            *LINE_KEY,
            "link_no",
            "source",
            F.col("hop.near").alias("near_addr"),
            F.col("hop.far").alias("far_addr"),
            F.coalesce(F.array_size("hop.replies"), F.lit(0))
            .cast("long")
            .alias("n_replies"),
            F.array_min("hop.replies.RTT").alias("min_rtt"),
            F.array_min("hop.replies.Rx.Sec").alias("first_rx_sec"),
        )
    )
