"""Builders for landed-file listings used by the tests. All content is made up."""

import datetime as dt
import io
import zipfile

from scoutlake.schema import PLAYER_COLUMNS

LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def csv_line(values):
    out = []
    for v in values:
        s = "" if v is None else v
        if isinstance(s, bytes):
            s = s.decode("latin-1")
        if any(ch in s for ch in ',"'):
            s = '"' + s.replace('"', '""') + '"'
        out.append(s)
    return ",".join(out)


def player_values(i, player=None, club=None):
    vals = {c: str(40 + (i * 7 + j) % 50) for j, c in enumerate(PLAYER_COLUMNS)}
    vals.update(player=player or f"Player {i}", country=f"Land{i % 3}", club=club or f"Club {i % 4}",
                value=f"${i + 1}.000")
    return vals


def csv_file(rows, columns=PLAYER_COLUMNS, eol="\n", trailing_empty=False):
    lines = [csv_line(columns)] + [csv_line([r[c] for c in columns]) for r in rows]
    text = eol.join(lines) + eol + (eol if trailing_empty else "")
    return text.encode("latin-1")


def listing_row(path, content, when=dt.datetime(2026, 7, 1, 12, 0, tzinfo=dt.timezone.utc)):
    return (path, when, len(content), content)


def zip_bytes(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()
