"""Notice templates for common public licences."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice and the key phrases that a match must contain verbatim.

    If ``key_phrases`` is empty, the entire text must match.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that identify a licence regardless of context.
PHRASES = (
    Template("mit", "under the MIT License"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Label, name and version of the GNU licences, which share their wording.
_GNU_LICENSES = (
    ("gpl-2", "GNU General Public License", "version 2"),
    ("gpl-3", "GNU General Public License", "version 3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "version 2.1"),
    ("lgpl-3", "GNU Lesser General Public License", "version 3"),
    ("agpl-3", "GNU Affero General Public License", "version 3"),
)

# Label and name of the Creative Commons licences, which share their wording.
_CREATIVE_COMMONS_LICENSES = (
    ("cc-by", "Attribution"),
    ("cc-by-sa", "Attribution-ShareAlike"),
    ("cc-by-nd", "Attribution-NoDerivatives"),
    ("cc-by-nc", "Attribution-NonCommercial"),
)

NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("hereby granted", "free of charge"),
    ),
    Template(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    *(
        Template(label, f"licensed under the {name}, {version}", (name, version))
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            label,
            f"under the terms of the {name} as published by the Free Software Foundation, "
            f"either {version} of the License",
            (name, version),
        )
        for label, name, version in _GNU_LICENSES
    ),
    *(
        Template(
            label,
            f"licensed under a Creative Commons {name} 4.0 International License",
            (f"Creative Commons {name} 4.0",),
        )
        for label, name in _CREATIVE_COMMONS_LICENSES
    ),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = (*PHRASES, *NOTICES)
