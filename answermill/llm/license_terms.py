"""Known licence families with their SPDX identifiers, notice phrases and restriction scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Restriction scores. They rank licences for filtering and are not legal advice.
FREE = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
UNKNOWN = 0.9
CLOSED = 1.0


@dataclass(frozen=True)
class License:
    """A licence family, matched by notice `phrases` or by the SPDX prefixes in `identifiers`."""

    label: str
    restriction: float
    identifiers: Sequence[str] = ()
    phrases: Sequence[str] = ()


UNKNOWN_LICENSE = License("unknown", UNKNOWN)

LICENSES = (
    License("cc0", FREE, ["cc0"], ["cc0", "creative commons zero"]),
    License(
        "public-domain",
        FREE,
        ["unlicense", "0bsd", "pddl", "wtfpl"],
        ["released into the public domain", "dedicated to the public domain"],
    ),
    License(
        "mit",
        PERMISSIVE,
        ["mit"],
        ["mit license", "permission is hereby granted free of charge"],
    ),
    License(
        "apache", PERMISSIVE, ["apache"], ["apache license", "apache software license"]
    ),
    License(
        "bsd",
        PERMISSIVE,
        ["bsd"],
        [
            "bsd license",
            "bsd style license",
            "redistribution and use in source and binary forms",
        ],
    ),
    License("isc", PERMISSIVE, ["isc"], ["isc license"]),
    License("zlib", PERMISSIVE, ["zlib"], ["zlib license"]),
    License("boost", PERMISSIVE, ["bsl"], ["boost software license"]),
    License("cc-by", PERMISSIVE, ["cc-by"], ["cc by", "creative commons attribution"]),
    License("mpl", WEAK_COPYLEFT, ["mpl"], ["mozilla public license"]),
    License("epl", WEAK_COPYLEFT, ["epl"], ["eclipse public license"]),
    License(
        "lgpl",
        WEAK_COPYLEFT,
        ["lgpl"],
        ["lesser general public license", "library general public license", "gnu lgpl"],
    ),
    License(
        "gpl",
        COPYLEFT,
        ["gpl"],
        ["general public license", "gnu gpl", "gplv2", "gplv3"],
    ),
    License("agpl", COPYLEFT, ["agpl"], ["affero general public license", "gnu agpl"]),
    License("gfdl", COPYLEFT, ["gfdl"], ["free documentation license"]),
    License("odbl", COPYLEFT, ["odbl"], ["open database license"]),
    License(
        "cc-by-sa",
        COPYLEFT,
        ["cc-by-sa"],
        ["cc by sa", "creative commons attribution sharealike"],
    ),
    License(
        "cc-by-nc",
        LIMITED_USE,
        ["cc-by-nc"],
        ["cc by nc", "creative commons attribution noncommercial"],
    ),
    License(
        "cc-by-nd",
        LIMITED_USE,
        ["cc-by-nd"],
        ["cc by nd", "creative commons attribution noderivatives"],
    ),
    License("reserved", CLOSED, ["proprietary", "unlicensed"], ["all rights reserved"]),
)

# Linking exceptions allow combining other work with copyleft work, which then counts as weak
# copyleft.
EXCEPTIONS = (
    License(
        "classpath-exception",
        WEAK_COPYLEFT,
        ["classpath-exception"],
        ["classpath exception"],
    ),
    License(
        "gcc-exception",
        WEAK_COPYLEFT,
        ["gcc-exception"],
        ["gcc runtime library exception"],
    ),
    License("llvm-exception", WEAK_COPYLEFT, ["llvm-exception"], ["llvm exceptions"]),
    License("syscall-exception", WEAK_COPYLEFT, ["linux-syscall-note"]),
)


@dataclass(frozen=True)
class LicensePolicy:
    """The licences and exceptions to detect, each with a configurable restriction score."""

    licenses: Sequence[License] = LICENSES
    exceptions: Sequence[License] = EXCEPTIONS

    def identify(self, identifier: str) -> License:
        """Resolve a lowercase identifier such as `gpl-2.0+` to a family by longest prefix match."""
        normalized = identifier.removesuffix("+") + "-"
        candidates = [
            (len(prefix), family)
            for family in (*self.licenses, *self.exceptions)
            for prefix in family.identifiers
            if normalized.startswith(prefix + "-")
        ]
        return (
            max(candidates, key=lambda pair: pair[0])[1]
            if candidates
            else UNKNOWN_LICENSE
        )
