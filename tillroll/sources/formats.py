"""File formats, with options that preserve special characters across a write/read round trip."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: dict[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"})

# RFC 4180 with quotes escaped by doubling. Whitespace and line breaks are preserved, and only empty
# fields are null. Multiline CSV is not splittable, so file size is capped to suit a single task.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "1000000",
    },
)
