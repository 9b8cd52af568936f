"""The two line formats of a bundle, written and read.

A data line wraps a payload, byte for byte, in the standard columns::

    {"Date":…,"Archiver":{"Version":…,"GitCommit":…,"ArchiveURL":…,"Filename":…},"Raw":<payload>}

The index line in the same position describes it::

    {"Filename":…,"Size":<bytes of the data line>,"TimeAdded":…}
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from baleyard.functions.arrow import per_value
from baleyard.functions.json_values import is_plain_json, with_json
from baleyard.functions.strict_json import loads, read_value, skip_space, storable
from baleyard.functions.times import parse_time_added

# The members of Archiver, in order, and the columns that hold them.
ARCHIVER_COLUMNS = {
    "Version": "version",
    "GitCommit": "git_commit",
    "ArchiveURL": "archive_url",
    "Filename": "filename",
}

_ENVELOPE = (
    "struct<date: string, version: string, git_commit: string, archive_url: string, filename: string,"
    " raw: string, payload: string>"
)
_SPELLINGS = {"Date": "date", "Archiver": "archiver", "Raw": "raw"}
# The characters of usual dates, builds, URLs and paths. Java matches them fastest when listed singly.
_PLAIN = f"[{string.ascii_letters}{string.digits} /:._@+-]"
_USUAL_HEAD = (
    rf'\A\{{"[Dd]ate":"{_PLAIN}*","[Aa]rchiver":\{{"Version":"{_PLAIN}*",'
    rf'"GitCommit":"{_PLAIN}*","ArchiveURL":"{_PLAIN}*",'
    rf'"Filename":"{_PLAIN}+"\}},"[Rr]aw":'
)
# Where the date and the four members stand when the usual head is split at its quotes.
_HEAD_POSITIONS = (3, 9, 13, 17, 21)
_USUAL_ENTRY = rf'\A\{{"Filename":"{_PLAIN}+","Size":[1-9][0-9]{{0,17}},"TimeAdded":"{_PLAIN}*"\}}\z'


def envelope_head(url: Column) -> Column:
    """A data line up to its payload, from the row's date, path and agent build."""
    archiver = F.struct(
        F.col("version").alias("Version"),
        F.col("git_commit").alias("GitCommit"),
        url.alias("ArchiveURL"),
        F.col("path").alias("Filename"),
    )
    opening = F.expr("""concat('{"Date":"', string(file_date), '","Archiver":')""")
    return F.concat(opening, F.to_json(archiver), F.lit(',"Raw":'))


def data_line(head: Column, raw: Column) -> Column:
    """The whole line as bytes, since a payload needn't be valid UTF-8."""
    return F.concat(head.cast("binary"), raw, F.lit(b"}"))


def escaped_length(text: Column) -> Column:
    """The bytes that ``text`` takes between the quotes of a JSON string."""
    return F.octet_length(F.to_json(F.array(text))) - len('[""]')


def index_line(filename: Column, size: Column, time_added: Column) -> Column:
    entry = F.struct(
        filename.alias("Filename"), size.alias("Size"), time_added.alias("TimeAdded")
    )
    return F.to_json(entry)


def _member_spans(line: str) -> dict[str, tuple[int, int]]:
    """Where each member's value stands in a valid JSON object. The last of a name counts."""
    spans = {}
    position = skip_space(line, line.index("{") + 1)
    closing = line.rindex("}")
    while position < closing:
        name, colon = read_value(line, position)
        _, end = read_value(line, colon + 1)
        spans[_SPELLINGS.get(name, name)] = colon + 1, end
        position = end + 1
    return spans


def _read_unusual_line(line: bytes) -> tuple | None:
    """The envelope fields of a line in any legal spelling; None if it isn't readable."""
    # Latin-1 gives one character per byte, so positions in the text are positions in the line.
    text = line.decode("latin-1")
    try:
        spans = _member_spans(text) if isinstance(loads(text), dict) else {}
    except ValueError:
        return None
    values = {name: line[start:end] for name, (start, end) in spans.items()}
    date, archiver = (
        loads(values.get(n, b"null").decode(errors="replace"))
        for n in ("date", "archiver")
    )
    if not isinstance(archiver, dict) or not storable(archiver.get("Filename")):
        return None
    raw = line[spans["raw"][0] : line.rindex(b"}")] if "raw" in spans else None
    members = (storable(archiver.get(name)) for name in ARCHIVER_COLUMNS)
    return storable(date), *members, raw, values.get("raw")


def with_envelope(rows: DataFrame, line: Column) -> DataFrame:
    """Add ``envelope``, the parts of a data line, or null if the line isn't readable.

    A readable line is one strict JSON object whose ``Archiver.Filename`` is a non-empty
    string. The struct holds ``date``, the members of Archiver, ``raw`` (all text from Raw's
    colon to the closing brace) and ``payload`` (the text of Raw's value, which differs from
    ``raw`` only if members follow it).

    Lines as the uploader spells them are read by built-in functions. Python sees only the
    others, and of those only the ones that could hold an Archiver.
    """
    head = F.col("_head")
    raw = F.col("_raw")
    usual = F.col("_usual")
    start = F.octet_length(head) + 1
    rest = F.substring(line.cast("binary"), start, F.octet_length(line) - start).cast(
        "string"
    )
    pieces = F.col("_pieces")
    parts = F.struct(*(pieces[position] for position in _HEAD_POSITIONS), raw, raw)
    doubtful = F.when(
        ~usual & (line.contains("rchiver") | line.contains("\\u00")),
        line.cast("binary"),
    )
    unusual = per_value(
        _read_unusual_line, doubtful, _ENVELOPE.replace("string", "binary")
    )
    envelope = F.when(usual, parts.cast(_ENVELOPE)).otherwise(unusual.cast(_ENVELOPE))
    return (
        rows.withColumn("_head", F.regexp_extract(line, _USUAL_HEAD, 0))
        .withColumn("_raw", F.when((head != "") & line.endswith("}"), rest))
        .withColumns({"_usual": is_plain_json(raw), "_pieces": F.split(head, '"')})
        .withColumn("envelope", envelope)
        .drop("_head", "_raw", "_usual", "_pieces")
    )


def with_index_entry(rows: DataFrame, line: Column) -> DataFrame:
    """Add ``entry``, the parts of an index line, or null if the line isn't readable.

    A readable line is one strict JSON object whose ``Filename`` is a non-empty string. The
    struct holds ``filename``, ``size`` and ``time_added`` (null where badly written), and
    ``written_time``, which is the JSON text of TimeAdded.

    Lines as the uploader spells them are split at their quotes. Only the others need a JSON parser.
    """
    pieces, quote = F.col("_pieces"), F.lit('"')
    filename = F.coalesce(pieces[3], "entry.Filename")
    size = F.coalesce(F.btrim(pieces[6], F.lit(":,")).cast("long"), "entry.Size")
    written_time = F.coalesce(F.concat(quote, pieces[9], quote), "entry.TimeAdded")
    entry = F.struct(
        filename.alias("filename"),
        size.alias("size"),
        parse_time_added(F.btrim(written_time, F.lit('"'))).alias("time_added"),
        written_time.alias("written_time"),
    )
    shape = "struct<Filename: string, Size: bigint, TimeAdded: variant>"
    rows = rows.withColumn(
        "_pieces", F.when(line.rlike(_USUAL_ENTRY), F.split(line, '"'))
    )
    parsed = with_json(rows, "entry", F.when(pieces.isNull(), line), shape)
    return parsed.withColumn("entry", F.when(filename != "", entry)).drop("_pieces")
