"""Report results as spreadsheet workbooks, split into bounded shards.

Each report is numbered in its stated order without a single-task window
(the sorted result is checkpointed and numbered by partition offsets), cut
into shards of at most ``shard_rows`` data rows, and every shard is written
by an executor as one ``.xlsx`` file: a bold white header on a dark blue
fill, header height 20, panes frozen below the header, even sheet rows
filled light blue, and column widths ``min(60, 2 + longest text)`` taken
over the whole report. Text is always written as text, never as a formula.

A value longer than a sheet cell can hold (32,767 characters) fails that
label's export before any of its files are written. File names are fixed by
label and shard, and each file is written under a temporary name and then
moved into place, so a retried task overwrites cleanly.
"""

from __future__ import annotations

import decimal
import io
import re
import uuid
import zipfile
from collections.abc import Iterable
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import text_form
from marquee.plans.export import REPORTS, SHEET_WIDTH_CAP, Report, label_folder
from marquee.sources import StoreTables

SHEET_MAX_DATA_ROWS = 1_048_575
CELL_MAX_CHARS = 32_767
HEADER_FILL = "2F5496"
BAND_FILL = "DCE6F1"
HEADER_HEIGHT = 20

MANIFEST_SCHEMA = "label string, shard int, path string, rows bigint"


class CellTooLong(ValueError):
    """A value exceeds the characters one sheet cell can hold."""


# ------------------------------------------------------------ xlsx encoding

_ILLEGAL_XML = re.compile("[\x00-\x08\x0b-\x1f￾￿]")
_ESCAPED = re.compile("_(?=x[0-9A-Fa-f]{4}_)")


def _xml_text(value: str) -> str:
    """Escape text for a cell; characters XML cannot carry use the _xHHHH_ form, and
    so does the underscore of text that already looks like one."""
    value = _ESCAPED.sub("_x005F_", value)
    return escape(_ILLEGAL_XML.sub(lambda m: f"_x{ord(m.group()):04X}_", value))


def column_letter(index: int) -> str:
    """Spreadsheet column name for a 1-based index: 1 -> A, 27 -> AA."""
    name = ""
    while index:
        index, rem = divmod(index - 1, 26)
        name = chr(65 + rem) + name
    return name


def _cell(ref: str, value, style: int) -> str:
    s = f' s="{style}"' if style else ""
    if value is None or (isinstance(value, float) and value != value):
        return f'<c r="{ref}"{s}/>' if style else ""
    if isinstance(value, bool):
        return f'<c r="{ref}"{s} t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return f'<c r="{ref}"{s}><v>{value!r}</v></c>'
    if isinstance(value, decimal.Decimal):
        return f'<c r="{ref}"{s}><v>{format(value, "f")}</v></c>'
    text = value if isinstance(value, str) else _text_of(value)
    return f'<c r="{ref}"{s} t="inlineStr"><is><t xml:space="preserve">{_xml_text(text)}</t></is></c>'


def _text_of(value) -> str:
    if hasattr(value, "isoformat"):
        return value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    if isinstance(value, (list, tuple)):
        return "[" + ", ".join("null" if v is None else str(v) for v in value) + "]"
    return str(value)


_STYLES = f"""<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">
<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>
<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font></fonts>
<fills count="4"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF{HEADER_FILL}"/><bgColor indexed="64"/></patternFill></fill>
<fill><patternFill patternType="solid"><fgColor rgb="FF{BAND_FILL}"/><bgColor indexed="64"/></patternFill></fill></fills>
<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>
<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>
<cellXfs count="3"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>
<xf numFmtId="0" fontId="1" fillId="2" borderId="0" xfId="0" applyFont="1" applyFill="1" applyAlignment="1"><alignment horizontal="center" vertical="center" wrapText="1"/></xf>
<xf numFmtId="0" fontId="0" fillId="3" borderId="0" xfId="0" applyFill="1"/></cellXfs>
</styleSheet>"""

_CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>
<Override PartName="/xl/styles.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>
</Types>"""

_ROOT_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""

_WORKBOOK_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>
<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>
</Relationships>"""


def _sheet_name(label: str) -> str:
    return re.sub(r"[\[\]:*?/\\]", "_", label)[:31] or "Sheet1"


def workbook_bytes(label: str, columns: list[str], widths: list[int],
                   rows: Iterable[tuple]) -> bytes:
    """One single-sheet workbook holding ``columns`` and ``rows``."""
    cols = "".join(f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>'
                   for i, w in enumerate(widths, start=1))
    letters = [column_letter(i) for i in range(1, len(columns) + 1)]
    header = "".join(_cell(f"{c}1", name, 1) for c, name in zip(letters, columns))
    parts = [
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        '<sheetViews><sheetView workbookViewId="0"><pane ySplit="1" topLeftCell="A2" '
        'activePane="bottomLeft" state="frozen"/></sheetView></sheetViews>'
        f'<sheetFormatPr defaultRowHeight="15"/><cols>{cols}</cols><sheetData>'
        f'<row r="1" ht="{HEADER_HEIGHT}" customHeight="1">{header}</row>']
    for r, row in enumerate(rows, start=2):
        style = 2 if r % 2 == 0 else 0
        cells = "".join(_cell(f"{c}{r}", v, style) for c, v in zip(letters, row))
        parts.append(f'<row r="{r}">{cells}</row>')
    parts.append("</sheetData></worksheet>")
    workbook = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                f'<sheets><sheet name="{escape(_sheet_name(label))}" sheetId="1" r:id="rId1"/>'
                '</sheets></workbook>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("[Content_Types].xml", _CONTENT_TYPES)
        z.writestr("_rels/.rels", _ROOT_RELS)
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS)
        z.writestr("xl/styles.xml", _STYLES)
        z.writestr("xl/worksheets/sheet1.xml", "".join(parts))
    return buf.getvalue()


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` as an address on the file system that Spark uses for it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    address = place.getFileSystem(conf).makeQualified(place).toString()
    return re.sub("^file:/+", "file:///", address)


def _put(path: str, data: bytes) -> None:
    """Write ``data`` to the address ``path``, via a temporary name."""
    from pyarrow import fs

    filesystem, where = fs.FileSystem.from_uri(path)
    parent = where.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    tmp = f"{where}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp) as out:
        out.write(data)
    filesystem.move(tmp, where)


# ------------------------------------------------------------ distributed export

def _layout(df: DataFrame) -> tuple[list[int], list[int]]:
    """Per column: sheet width and the longest text form (one aggregate)."""
    longest = [F.coalesce(F.max(F.length(text_form(f.name, f.dataType))), F.lit(0)).alias(f"_m{i}")
               for i, f in enumerate(df.schema.fields)]
    row = df.agg(*longest).first()
    raw = [int(row[i]) for i in range(len(df.columns))]
    widths = [min(SHEET_WIDTH_CAP, 2 + max(len(c), m)) for c, m in zip(df.columns, raw)]
    return widths, raw


def numbered_in_order(fixed: DataFrame) -> DataFrame:
    """Add ``_row`` (0-based) following the order of a checkpointed ``fixed``.

    A checkpoint keeps its partitions as they were sorted; rows are numbered
    by their position in a partition plus the rows of all earlier
    partitions, without a single-task window.
    """
    located = fixed.select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_mono"))
    counts = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                          F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count.
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0))
                            .alias("_offset"))
    return located.join(F.broadcast(offsets), "_part").select(
        *[F.col(f"`{c}`") for c in fixed.columns],
        (F.col("_offset") + F.col("_mono") - F.col("_first")).alias("_row"))


def export_report_workbooks(df: DataFrame, label: str, out_dir: str,
                            shard_rows: int = 100_000) -> DataFrame:
    """Write one report as workbook shards; return its manifest rows."""
    if not 0 < shard_rows <= SHEET_MAX_DATA_ROWS:
        raise ValueError(f"shard_rows must be in 1..{SHEET_MAX_DATA_ROWS}")
    # The report is computed once; the size scan and the numbering read the checkpoint.
    fixed = df.checkpoint(eager=True)
    widths, longest = _layout(fixed)
    for name, n in zip(df.columns, longest):
        if n > CELL_MAX_CHARS:
            raise CellTooLong(f"{label}: column {name} holds a value of {n} characters; "
                              f"a sheet cell holds at most {CELL_MAX_CHARS}")
    columns = list(df.columns)
    folder = f"{out_dir.rstrip('/')}/{label_folder(label)}"
    address = _qualified(df.sparkSession, folder)
    numbered = numbered_in_order(fixed).withColumn(
        "_shard", F.floor(F.col("_row") / shard_rows).cast("int"))
    # Shard 0 always exists: an empty report still gets its header-only file.
    marker = df.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields],
        F.lit(-1).cast("long").alias("_row"), F.lit(0).alias("_shard"))
    rows = numbered.unionByName(marker)

    def write_shard(key: tuple, rows: pa.Table) -> pa.Table:
        # Arrow keeps whole numbers whole where a column also has nulls.
        shard = key[0].as_py()
        data = rows.filter(pc.greater_equal(rows["_row"], 0)).sort_by("_row")
        values = zip(*(data[i].to_pylist() for i in range(len(columns))))
        name = f"shard-{shard:05d}.xlsx"
        _put(f"{address}/{name}", workbook_bytes(label, columns, widths, values))
        return pa.table({"label": [label], "shard": pa.array([shard], pa.int32()),
                         "path": [f"{folder}/{name}"], "rows": [data.num_rows]})

    return (rows.groupBy("_shard").applyInArrow(write_shard, MANIFEST_SCHEMA)
                .select("label", "shard", "path", "rows"))


def export_workbooks(spark: SparkSession, tables: StoreTables, out_dir: str, work_dir: str,
                     shard_rows: int = 100_000,
                     reports: tuple[Report, ...] = REPORTS) -> DataFrame:
    """Export every report as workbook shards; return the manifest of written files.

    A report with a value too long for a cell is logged and contributes no
    manifest rows; the others are still written. Any other failure ends the export.
    """
    import logging

    log = logging.getLogger("marquee.workbooks")
    manifests = []
    for report in reports:
        try:
            m = export_report_workbooks(report.build(spark, tables, work_dir), report.label,
                                        out_dir, shard_rows)
            manifests.append(m.checkpoint(eager=True))
        except CellTooLong:
            log.exception("[%s] does not fit in a workbook", report.label)
    if not manifests:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    out = manifests[0]
    for m in manifests[1:]:
        out = out.unionByName(m)
    return out.select("label", F.col("shard").cast(T.IntegerType()), "path", "rows")
