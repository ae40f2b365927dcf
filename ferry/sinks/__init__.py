"""Landed tables with their staged swaps, and copies that stay readable while they are replaced."""

from ferry.sinks.landing import BACKUP_SUFFIX, STAGING_SUFFIX, LandingZone
from ferry.sinks.versions import VersionedCopy

__all__ = ["BACKUP_SUFFIX", "STAGING_SUFFIX", "LandingZone", "VersionedCopy"]
