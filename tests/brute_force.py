"""Row-by-row reference implementations of the jobs in plain Python. They share no code with the library."""

import hashlib
import json
import math
import re
import struct
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from functools import cache

import pyarrow.parquet as pq
import regex

TRIM_CHARS = "".join(map(chr, range(33)))
TEXT_FIELDS = ("title", "author", "subject", "keywords", "creator", "producer")
FIELDS = ("page_count", *TEXT_FIELDS, "created_at", "modified_at", "trapped")
MODES = (
    "none",
    "regex",
    "textdetection",
    "regexORtextdetection",
    "textdetectionORregex",
)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def select_fields(row: dict, names: str) -> dict:
    return {name: row.get(name) for name in names.split()}


def group_by(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def basename(path: str) -> str:
    return path.rpartition("/")[2]


def is_visible(path: str) -> bool:
    return basename(path)[:1] not in ("", ".")


def split_extension(name: str | None) -> tuple[str, str] | None:
    return (
        tuple(part.strip(TRIM_CHARS) for part in name.rsplit(".", 1))
        if name and "." in name
        else None
    )


def replace_extension(name: str, extension: str) -> str:
    return f"{(split_extension(name) or [name])[0]}.{extension}"


_PDF_TOKEN_PATTERN = re.compile(
    rb"(?:\s|%[^\r\n]*)*(<<|>>|[\[\](]|<[0-9A-Fa-f\s]*>|\d+\s+\d+\s+(?:R|obj)\b|/?[^\s()<>\[\]/%]*)"
)


def _parse_literal_string(data: bytes, position: int) -> tuple[bytes, int]:
    out, depth = b"", 1
    while True:
        byte = bytes([data[position]])
        position = position + 1
        depth += (byte == b"(") - (byte == b")")
        if not depth:
            return out, position
        if byte == b"\\":
            escape = re.match(rb"(?s)[0-7]{1,3}|\r\n|.", data[position : position + 3])[
                0
            ]
            position += len(escape)
            escape_map = {
                b"n": b"\n",
                b"r": b"\r",
                b"t": b"\t",
                b"b": b"\b",
                b"f": b"\f",
                b"\n": b"",
                b"\r": b"",
                b"\r\n": b"",
            }
            byte = (
                bytes([int(escape, 8) % 256])
                if escape[0] in b"01234567"
                else escape_map.get(escape, escape)
            )
        elif byte == b"\r":
            byte = b"\n"
            position = position + (data[position] == 10)
        out += byte


def _parse_pdf_value(data: bytes, position: int):
    """Return the next value and its end offset. Values are dicts, lists, bytes (PDF strings) or str (other tokens)."""
    match = _PDF_TOKEN_PATTERN.match(data, position)
    token, position = match[1], match.end()
    if not token:
        raise IndexError(position)
    if token == b"(":
        return _parse_literal_string(data, position)
    if token in (b"<<", b"["):
        items = []
        while (item := _parse_pdf_value(data, position))[0] not in (">>", "]"):
            items.append(item[0])
            position = item[1]
        return (dict(zip(items[::2], items[1::2])) if token == b"<<" else items), item[
            1
        ]
    if token.startswith(b"<"):
        digits = "".join(token[1:-1].decode().split())
        return bytes.fromhex(digits + "0" * (len(digits) % 2)), position
    return token.decode("latin-1"), position


def _scan_pdf(content: bytes) -> tuple[dict, dict, list]:
    objects = {}
    trailer = {}
    streams = []
    position = 0
    last_object = None
    try:
        while True:
            token, position = _parse_pdf_value(content, position)
            if token == "trailer":
                trailer, position = _parse_pdf_value(content, position)
            elif token == "stream":
                start = content.index(b"\n", position) + 1
                position = start + int(last_object["/Length"])
                streams.append((last_object, content[start:position]))
                trailer = (
                    last_object if last_object.get("/Type") == "/XRef" else trailer
                )
            elif isinstance(token, str) and token.endswith("obj") and token != "endobj":
                last_object, position = _parse_pdf_value(content, position)
                objects[int(token.split()[0])] = last_object
    except (IndexError, ValueError, TypeError):
        return objects, trailer, streams


def _decode_pdf_text(raw) -> str | None:
    if not isinstance(raw, bytes):
        return None
    return (
        raw[2:].decode("utf-16-be", "replace")
        if raw.startswith(b"\xfe\xff")
        else raw.decode("latin-1")
    )


def _parse_pdf_date(text: str | None) -> datetime | None:
    match = re.fullmatch(
        r"D:(\d{4})" + r"(\d\d)?" * 5 + r"(?:Z|([+-])(\d\d)(?:'([0-5]\d))?'?)?",
        text or "",
    )
    try:
        parts = [
            int(part or default)
            for part, default in zip(match.groups(), (0, 1, 1, 0, 0, 0))
        ]
        offset = timedelta(hours=int(match[8] or 0), minutes=int(match[9] or 0)) * (
            -1 if match[7] == "-" else 1
        )
        return datetime(*parts, tzinfo=timezone(offset)).astimezone(timezone.utc)
    except (AttributeError, ValueError, OverflowError):
        return None


@cache
def catalog(content: bytes | None, unpack: bool = False) -> dict:
    def build_failure(code: str) -> dict:
        return {
            "reader": reader,
            "route": "failure",
            "error_code": code,
            **dict.fromkeys(FIELDS),
        }

    def resolve(parent, key: str):
        value = parent.get(key) if isinstance(parent, dict) else None
        return (
            objects.get(int(value.split()[0]))
            if isinstance(value, str) and value.endswith(" R")
            else value
        )

    reader = "plain"
    if not (content or b"").startswith(b"%PDF-"):
        return build_failure("not_pdf")
    objects, trailer, streams = _scan_pdf(content)
    object_streams = [item for item in streams if item[0].get("/Type") == "/ObjStm"]
    if "/Encrypt" in trailer or (object_streams and not unpack):
        return build_failure("unsupported_pdf")
    for header, data in object_streams:
        reader = "parser"
        try:
            data, first = zlib.decompress(data), int(header["/First"])
        except zlib.error:
            return build_failure("damaged_pdf")
        index = list(map(int, data[:first].split()))
        objects |= {
            number: _parse_pdf_value(data, first + offset)[0]
            for number, offset in zip(index[::2], index[1::2])
        }
    count = resolve(resolve(resolve(trailer, "/Root"), "/Pages"), "/Count")
    info = resolve(trailer, "/Info")
    if not (isinstance(count, str) and count.isdigit()):
        return build_failure("damaged_pdf")
    trapped = resolve(info, "/Trapped")
    return {
        "reader": reader,
        "route": "success",
        "error_code": None,
        "page_count": int(count),
        **{
            name: _decode_pdf_text(resolve(info, f"/{name.title()}"))
            for name in TEXT_FIELDS
        },
        "created_at": _parse_pdf_date(_decode_pdf_text(resolve(info, "/CreationDate"))),
        "modified_at": _parse_pdf_date(_decode_pdf_text(resolve(info, "/ModDate"))),
        "trapped": (
            trapped[1:]
            if isinstance(trapped, str) and trapped.startswith("/")
            else None
        ),
    }


def logged_attributes(file: dict) -> list[dict]:
    entry = catalog(file["content"])
    values = {"error.code": entry["error_code"]}
    if entry["route"] == "success":
        dates = {
            "pdf.date.creation": entry["created_at"],
            "pdf.date.modified": entry["modified_at"],
        }
        values = {
            "filename": basename(file["path"]),
            "pdf.page.count": str(entry["page_count"]),
        }
        values |= {f"pdf.{name}": entry[name] for name in (*TEXT_FIELDS, "trapped")}
        values |= {
            key: date and date.isoformat().replace("+00:00", "Z")
            for key, date in dates.items()
        }
    log_rows = [
        {
            "path": file["path"],
            "route": entry["route"],
            "attribute": key,
            "value": value,
        }
        for key, value in values.items()
    ]
    return log_rows if is_visible(file["path"]) else []


def split(file: dict) -> list[dict] | None:
    """Return a file's pages, or None if it can't be split."""
    count = catalog(file["content"])["page_count"]
    images = [
        item
        for item in _scan_pdf(file["content"] or b"")[2]
        if item[0].get("/Subtype") == "/Image"
    ]
    if count != len(images):
        return None
    stem, extension = split_extension(basename(file["path"])) or (
        sha256(file["path"]),
        "pdf",
    )
    return [
        {
            "path": file["path"],
            "page_no": page_no,
            "page_count": count,
            "filename": f"{stem}_{page_no:05d}.{extension}",
            "pixels": data,
            "whole": len(data) == int(header["/Width"]) * int(header["/Height"]),
        }
        for page_no, (header, data) in enumerate(images, start=1)
    ]


def decode_pixel_text(pixels: bytes) -> str | None:
    try:
        return pixels.rstrip(b"\xff").decode()
    except UnicodeDecodeError:
        return None


def parse_tiff_frames(
    content: bytes | None,
) -> tuple[list[tuple[int, int, bytes]], bool]:
    """Return (width, height, pixels) for each frame before any corruption, and whether the file is intact."""
    byte_order = {b"II*\x00": "<", b"MM\x00*": ">"}.get((content or b"")[:4])
    frames = []
    try:
        (ifd_offset,) = struct.unpack_from(byte_order + "I", content, 4)
        while ifd_offset:
            (count,) = struct.unpack_from(byte_order + "H", content, ifd_offset)
            tags = {}
            for entry in range(ifd_offset + 2, ifd_offset + 2 + 12 * count, 12):
                tag, field_type = struct.unpack_from(byte_order + "HH", content, entry)
                (tags[tag],) = struct.unpack_from(
                    byte_order + ("H" if field_type == 3 else "I"), content, entry + 8
                )
            (ifd_offset,) = struct.unpack_from(
                byte_order + "I", content, ifd_offset + 2 + 12 * count
            )
            frames.append(
                (
                    tags[256],
                    tags[257],
                    *struct.unpack_from(f"{tags[279]}s", content, tags[273]),
                )
            )
    except (TypeError, struct.error):
        return frames, False
    return frames, True


@cache
def _word_ngrams(word: str) -> list[str]:
    padded = f" {word} "
    ngrams = [
        padded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(padded) - n + 1)
    ]
    return [ngram for ngram in ngrams if ngram != " "]


@cache
def grams(text: str | None) -> Counter:
    return Counter(
        ngram
        for word in regex.findall(r"[\p{L}\p{M}]+", text or "")
        for ngram in _word_ngrams(word)
    )


def train(
    labelled_texts, divisor: int = 10_000
) -> dict[tuple[str, str], tuple[int, int]]:
    """Build language profiles that map (language, n-gram) to (count, total count of n-grams of that length)."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in labelled_texts:
        if lang is not None:
            counts[lang].update(grams(text))
    for lang, ngram_counts in counts.items():
        for ngram, freq in ngram_counts.items():
            totals[lang, len(ngram)] += freq
    return {
        (lang, ngram): (freq, totals[lang, len(ngram)])
        for lang, ngram_counts in counts.items()
        for ngram, freq in ngram_counts.items()
        if freq * divisor > totals[lang, 1]
    }


def build_language_ranker(profiles: dict):
    """Return a function that maps a text to (language, score, probability) tuples, highest score first."""
    weights = defaultdict(list)
    for (lang, ngram), (freq, total) in profiles.items():
        weights[ngram].append(
            (lang, math.floor(1e6 * math.log(1 + freq / total / 0.00005) + 0.5))
        )

    @cache
    def rank(text: str | None) -> list[tuple[str, int, float]]:
        scores = defaultdict(int)
        for ngram, count in grams(text).items():
            for lang, weight in weights.get(ngram, ()):
                scores[lang] += count * weight
        ranked = sorted(scores.items(), key=lambda item: (-item[1], item[0]))
        likelihoods = [math.exp((score - ranked[0][1]) / 1e6) for _, score in ranked]
        return [
            (lang, score, likelihood / sum(likelihoods))
            for (lang, score), likelihood in zip(ranked, likelihoods)
        ]

    return rank


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, left in enumerate(source, start=1):
        current_row = [i]
        for j, right in enumerate(target):
            current_row.append(
                min(
                    previous_row[j + 1] + 1,
                    current_row[j] + 1,
                    previous_row[j] + (left != right),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def _load_language_profiles(files: list[dict]) -> dict:
    profiles = {}
    for file in sorted(files, key=lambda file: file["file_name"]):
        try:
            body = json.loads(file["body"])
            counts = [*body["n_words"], *body["freq"].values()]
            is_valid = len(body["n_words"]) == 3 and {
                type(count) for count in counts
            } == {int}
            if is_valid and isinstance(body["name"], str) and min(body["n_words"]) > 0:
                profiles.setdefault(body["name"], body)
        except (ValueError, KeyError, TypeError):
            continue
    return {
        (lang, ngram): (freq, body["n_words"][len(ngram) - 1])
        for lang, body in profiles.items()
        for ngram, freq in body["freq"].items()
        if freq > 0 and 1 <= len(ngram) <= 3
    }


class ReferenceDataset:
    """Loads the tables in a data directory and computes expected results from them."""

    def __init__(self, folder: str):
        self.folder = folder
        self.codes = {row["iso1"]: row["iso3"] for row in self.table("language_codes")}
        self.supported = {
            row["iso1"]: row["iso3"]
            for row in self.table("language_codes")
            if row["supported"]
        }
        self.packs = {row["code"] for row in self.table("language_packs")}
        self.rank = build_language_ranker(
            _load_language_profiles(self.table("profile_files"))
        )

    def table(self, name: str, dedup_key: str | None = None) -> list[dict]:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )
        return (
            list({row[dedup_key]: row for row in rows}.values()) if dedup_key else rows
        )

    def attempts(self) -> list[dict]:
        return [
            row
            for row in self.table("route_events", "event_id")
            if row["route"] in ("success", "original", "failure")
        ]

    def current_versions(self, *tables: str) -> list[dict]:
        versions = group_by(
            (row for name in tables for row in self.table(name)),
            lambda row: row["path"],
        )
        return [
            max(
                rows,
                key=lambda row: (
                    row["modification_time"],
                    row.get("arrival_id", -math.inf),
                ),
            )
            for rows in versions.values()
        ]

    def detect(self, text: str | None) -> str | None:
        return next(
            (
                self.supported[lang]
                for lang, _, prob in self.rank(text)
                if prob >= 0.1 and lang in self.supported
            ),
            None,
        )

    def language(
        self, name: str | None, attributes: dict | None = None, mode: str = "regex"
    ) -> tuple[str, str]:
        match = re.search(r".*[-|_](\w{2,3})[-|_]\d{5}\.\w{3,4}", name or "", re.ASCII)
        candidates = {
            "regex": match and match[1],
            "textdetection": "textdetection" in mode and self.detect(name),
        }
        origin = next(
            (origin for origin in mode.split("OR") if candidates.get(origin)), None
        )
        code = origin and (
            self.codes.get(candidates[origin])
            if len(candidates[origin]) == 2
            else candidates[origin]
        )
        if code in self.packs:
            return code, "regex" if origin == "regex" else "detected"
        attribute_lang = (attributes or {}).get("lang")
        return attribute_lang if attribute_lang in self.packs else "eng", "default"

    def page_texts(self, file: dict) -> list[dict]:
        if not is_visible(file["path"]):
            return []
        failure_row = {
            "path": file["path"],
            "route": "failure",
            "language": None,
            "text": None,
        }
        if (pages := split(file)) is None:
            return [
                failure_row
                | {"page_no": 0, "stage": "split", "filename": basename(file["path"])}
            ]
        results = []
        for page in pages:
            row = failure_row | {"page_no": page["page_no"]}
            tiff_name = replace_extension(page["filename"], "tif")
            text = decode_pixel_text(page["pixels"])
            if not page["whole"]:
                results.append(
                    row | {"stage": "rasterize", "filename": page["filename"]}
                )
            elif text is None:
                results.append(row | {"stage": "ocr", "filename": tiff_name})
            else:
                ocr_fields = {
                    "route": "ocr",
                    "filename": replace_extension(tiff_name, "txt"),
                    "language": self.language(tiff_name)[0],
                    "text": text,
                }
                results.append(row | {"stage": "ocr"} | ocr_fields)
        return results

    def recognize(
        self, image: dict, mode: str = "regex", own_modes: bool = True
    ) -> dict:
        """Return the expected OCR result for an image: a text record or a failure record."""
        attributes, modes = image["attributes"] or {}, {}
        for column, key, default, max_value in (
            ("page_seg_mode", "psm", 3, 13),
            ("engine_mode", "oem", 2, 2),
        ):
            value = (
                str(default)
                if attributes.get(key) is None or not own_modes
                else attributes[key]
            )
            modes[column] = (
                int(value)
                if re.fullmatch("[+-]?[0-9]+", value) and 0 <= int(value) <= max_value
                else None
            )
        frames, _ = parse_tiff_frames(image["content"])
        text = decode_pixel_text(frames[0][2]) if frames else None
        error = (
            "bad_option"
            if None in modes.values()
            else "unreadable" if text is None else None
        )
        if error:
            return {
                "source_id": image["file_id"],
                "route": "failure",
                "error_code": error,
                **select_fields(image, "filename mime_type"),
            }
        language, origin = self.language(image["filename"], attributes, mode)
        ocr_fields = {
            "filename": replace_extension(image["filename"] or image["file_id"], "txt"),
            "mime_type": "text/plain",
            "text": text,
        }
        return {
            "source_id": image["file_id"],
            "route": "ocr",
            "language": language,
            "language_origin": origin,
            **ocr_fields,
            **modes,
        }
