"""Connect Python tasks to the filesystems configured in the session's Hadoop settings."""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import product
from urllib.parse import unquote

from pyarrow import fs as arrow_fs

type Settings = Mapping[str, str]

# Map each PyArrow connection option to its Hadoop config key suffix.
_S3_OPTIONS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}
_AZURE_OPTIONS = {
    "account_key": "account.key",
    "sas_token": "sas.fixed.token",
    "client_id": "account.oauth2.client.id",
    "client_secret": "account.oauth2.client.secret",
    "tenant_id": "account.oauth2.client.endpoint",
}
# Matches the Hadoop config keys that are passed to tasks.
STORE_SETTINGS_PATTERN = (
    rf"^(fs\.viewfs\.mounttable\..*|fs\.s3a\.(bucket\..*\.)?({'|'.join(_S3_OPTIONS.values())})"
    r"|fs\.azure\.(account|sas)\..*|dfs\.(nameservices|ha\.namenodes|namenode\.rpc-address|client\.failover\.proxy).*)$"
)


class UnusableStoreError(ValueError):
    """Raised when tasks cannot access a store, so no job should start on it."""


def split_uri(path: str) -> tuple[str, str, str]:
    """Split a fully qualified path into scheme, authority and path, without percent-decoding."""
    return re.fullmatch(r"(?s)([\w+.-]+):(?://([^/]*))?(.*)", path).groups("")


def get_mount_points(mount_table: str, settings: Settings) -> dict[str, str]:
    """Map each mount point in a ``viewfs`` mount table to its target path. The fallback's key is an empty string."""
    prefix = f"fs.viewfs.mounttable.{mount_table or 'default'}.link"
    matches = (
        re.fullmatch(rf"{re.escape(prefix)}(?:\.(/.*)|Fallback|MergeSlash)", key)
        for key in settings
    )
    return {
        (link[1] or "").rstrip("/"): settings[link[0]].rstrip("/")
        for link in matches
        if link
    }


def resolve_mount_path(path: str, settings: Settings) -> str:
    """Resolve a ``viewfs`` path to its underlying filesystem path. Other paths are returned unchanged."""
    scheme, mount_table, uri_path = split_uri(path)
    if scheme != "viewfs":
        return path
    mounts = get_mount_points(mount_table, settings)
    mount_point = max(
        (mount for mount in mounts if f"{uri_path}/".startswith(f"{mount}/")),
        key=len,
        default=None,
    )
    if mount_point is None:
        raise UnusableStoreError(f"{path} lies under no mount point")
    return resolve_mount_path(
        unquote(mounts[mount_point]) + uri_path.removeprefix(mount_point), settings
    )


def connect(
    scheme: str, authority: str, settings: Settings
) -> tuple[arrow_fs.FileSystem, str]:
    """Return a PyArrow filesystem for the store and its path prefix (the bucket or container, if any)."""
    match scheme:
        case "file":
            return arrow_fs.LocalFileSystem(), ""
        case "hdfs":
            hdfs_conf = {
                key: value for key, value in settings.items() if key.startswith("dfs.")
            }
            return (
                arrow_fs.HadoopFileSystem(
                    f"hdfs://{authority}", 0, extra_conf=hdfs_conf
                ),
                "",
            )
        case "s3" | "s3a":
            return (
                arrow_fs.S3FileSystem(**get_s3_options(authority, settings)),
                authority,
            )
        case "wasb" | "wasbs" | "abfs" | "abfss":
            container, _, host = authority.partition("@")
            return (
                arrow_fs.AzureFileSystem(
                    **get_azure_options(container, host, settings)
                ),
                container,
            )
        case "gs":
            return arrow_fs.GcsFileSystem(), authority
    raise UnusableStoreError(f"tasks cannot open {scheme}: paths")


def get_s3_options(bucket: str, settings: Settings) -> dict[str, str]:
    """Return S3 connection options. Per-bucket settings take precedence over global ones."""
    return _resolve_options(
        _S3_OPTIONS, (f"fs.s3a.bucket.{bucket}.{{}}", "fs.s3a.{}"), settings
    )


def get_azure_options(container: str, host: str, settings: Settings) -> dict[str, str]:
    """Return Azure connection options for one auth method: SAS token, else account key, else client secret."""
    options = _resolve_options(
        _AZURE_OPTIONS, (f"fs.azure.{{}}.{host}", "fs.azure.{}"), settings
    )
    if sas_token := settings.get(
        f"fs.azure.sas.{container}.{host}", options.get("sas_token")
    ):
        options = {"sas_token": "?" + sas_token.removeprefix("?")}
    elif "account_key" in options:
        options = {"account_key": options["account_key"]}
    elif "tenant_id" in options:
        options["tenant_id"] = split_uri(options["tenant_id"])[2].split("/")[1]
    return {"account_name": host.partition(".")[0], **options}


def _resolve_options(
    option_keys: Mapping[str, str], templates: tuple[str, ...], settings: Settings
) -> dict[str, str]:
    resolved: dict[str, str] = {}
    for template, (option, key) in product(templates, option_keys.items()):
        if value := settings.get(template.format(key)):
            resolved.setdefault(option, value)
    return resolved
