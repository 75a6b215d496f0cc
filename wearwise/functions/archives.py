"""Extraction of single-file ZIP archives, which Spark does not support natively."""

import io
import lzma
import stat
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

_ENCRYPTED_FLAG = 0x1
_ZIP_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    NotImplementedError,
    OSError,
    ValueError,
)
_RESULT_TYPE = pa.struct({"fault": pa.string(), "content": pa.binary()})


def _is_plain_file(member: zipfile.ZipInfo) -> bool:
    is_regular = stat.S_IFMT(member.external_attr >> 16) in (0, stat.S_IFREG)
    return is_regular and not member.is_dir() and not member.flag_bits & _ENCRYPTED_FLAG


def _extract_member(content: bytes, expected_name: str, expected_size: int) -> dict:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            match archive.infolist():
                case [
                    member
                ] if member.orig_filename == expected_name and _is_plain_file(member):
                    with archive.open(member) as stream:
                        return {"content": stream.read(max(expected_size, 0) + 1)}
            return {"fault": "wrong_members"}
    except _ZIP_READ_ERRORS:
        return {"fault": "not_zip"}


def extract_single_member(
    archive: str, expected_name: str, expected_size: str
) -> Column:
    """Return a struct with the file's ``content`` or a ``fault`` ('not_zip' or 'wrong_members').

    Decompression stops one byte past the expected size. This is enough to detect a size mismatch
    and prevents a zip bomb from exhausting executor memory.
    """

    @arrow_udf("struct<fault: string, content: binary>")
    def unzip_udf(archives: pa.Array, names: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(archives.to_pylist(), names.to_pylist(), sizes.to_pylist())
        return pa.array(
            [None if r[0] is None else _extract_member(*r) for r in rows], _RESULT_TYPE
        )

    return unzip_udf(expr(archive), expr(expected_name), expr(expected_size))
