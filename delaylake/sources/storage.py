"""Files opened by Python code in tasks, named by the addresses that Spark uses."""

from __future__ import annotations

from pyarrow import fs

#: Schemes of Hadoop's S3 connectors; pyarrow knows that storage as ``s3``.
S3_SCHEMES = ("s3a://", "s3n://")


def pyarrow_address(address: str) -> str:
    """The address as pyarrow reads it: ``s3a://`` becomes ``s3://``, ``file:/x`` becomes ``/x``."""
    for scheme in S3_SCHEMES:
        if address.startswith(scheme):
            return f"s3://{address[len(scheme):]}"
    if address.startswith("file:/") and not address.startswith("file://"):
        return address[len("file:"):]
    return address


def open_storage(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the place within it."""
    return fs.FileSystem.from_uri(pyarrow_address(address))
