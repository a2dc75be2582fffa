"""Resolve a link against the origin of the page it was found on.

Browsers resolve ``new URL(href, origin)``: dot segments are removed, the host
is lower-cased, a default port is dropped, the root ``/`` is added and unsafe
characters are percent-encoded.  Python's ``urljoin`` does only the first, so
this helper adds the rest.  It runs per value inside an Arrow UDF.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin, urlsplit

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SPECIAL_PORTS = {"http": 80, "https": 443, "ws": 80, "wss": 443, "ftp": 21, "file": None}
_SCHEME = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*):")
_STRIP = "".join(chr(i) for i in range(0x21))
# Characters percent-encoded in a path, a query and a fragment of a special URL.
_PATH_ENCODE = set(' "#<>?`{}')
_QUERY_ENCODE = set(' "#<>\'')
_FRAGMENT_ENCODE = set(' "<>`')
_BAD_HOST = re.compile(r"[\x00-\x20#%/:<>?@\[\\\]^|]")


def _encode(text: str, unsafe: set) -> str:
    out = []
    for ch in text:
        if ord(ch) < 0x20 or ord(ch) == 0x7F or ord(ch) > 0x7E or ch in unsafe:
            out.append("".join(f"%{b:02X}" for b in ch.encode("utf-8")))
        else:
            out.append(ch)
    return "".join(out)


def origin_of(page_url: str):
    """``scheme://host[:port]`` of a page URL, or ``None`` when it has no host."""
    try:
        parts = urlsplit(page_url.strip(_STRIP))
        if not parts.scheme or not parts.hostname:
            return None
        host = parts.hostname.lower()
        port = parts.port
    except ValueError:
        return None
    scheme = parts.scheme.lower()
    if port is not None and port != SPECIAL_PORTS.get(scheme):
        return f"{scheme}://{host}:{port}"
    return f"{scheme}://{host}"


def resolve(href, page_url):
    """Absolute URL of ``href`` resolved against the origin of ``page_url``; ``None`` if impossible."""
    if href is None or page_url is None:
        return None
    base = origin_of(page_url)
    if base is None:
        return None
    href = href.strip(_STRIP).replace("\t", "").replace("\n", "").replace("\r", "")
    m = _SCHEME.match(href)
    if m and m.group(1).lower() not in SPECIAL_PORTS:
        # Opaque URLs such as javascript: or mailto: are kept as written.
        return m.group(1).lower() + ":" + _encode(href[m.end():], set())
    # Only in front of a query or fragment does a backslash count as a slash.
    path_end = re.search(r"[?#]|$", href).start()
    href = href[:path_end].replace("\\", "/") + href[path_end:]
    try:
        joined = urljoin(base + "/", href)
        parts = urlsplit(joined)
        scheme = parts.scheme.lower()
        host = (parts.hostname or "").lower()
        port = parts.port
    except ValueError:
        return None
    if scheme in SPECIAL_PORTS and scheme != "file" and (not host or _BAD_HOST.search(host)):
        return None
    netloc = host
    if port is not None and port != SPECIAL_PORTS.get(scheme):
        netloc = f"{host}:{port}"
    path = parts.path or "/"
    out = f"{scheme}://{netloc}{_encode(path, _PATH_ENCODE)}"
    if "?" in joined.partition("#")[0]:
        out += "?" + _encode(parts.query, _QUERY_ENCODE)
    if "#" in joined:
        out += "#" + _encode(parts.fragment, _FRAGMENT_ENCODE)
    return out


def _resolve_batch(href: pa.Array, page_url: pa.Array) -> pa.Array:
    return pa.array([resolve(h, u) for h, u in zip(href.to_pylist(), page_url.to_pylist())],
                    type=pa.string())


resolve_url_udf = F.arrow_udf(_resolve_batch, StringType())
