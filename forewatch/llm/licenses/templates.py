"""Text templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its label. Partial matches are allowed if all key phrases match exactly.

    A template without key phrases must match word for word.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that identify a license family wherever they appear.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

_GNU_LICENSES = {
    "gpl-2.0": ("GNU General Public License", "version 2"),
    "gpl-3.0": ("GNU General Public License", "version 3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "version 2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "version 3"),
    "agpl-3.0": ("GNU Affero General Public License", "version 3"),
}
_GNU_WORDINGS = (
    "licensed under the {}, {}",
    "under the terms of the {} as published by the Free Software Foundation, "
    "either {} of the License",
)

_CREATIVE_COMMONS_TERMS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Common license titles, keyed by SPDX identifier.
_TITLES = {
    "mit": ("MIT License", "MIT Licence"),
    "apache-2.0": (
        "Apache License Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "bsd-2-clause": ("BSD 2-Clause", "2-Clause BSD"),
    "bsd-3-clause": ("BSD 3-Clause", "3-Clause BSD"),
    "isc": ("ISC License",),
    "mpl-2.0": ("Mozilla Public License Version 2.0", "Mozilla Public License 2.0"),
    "epl-2.0": ("Eclipse Public License v 2.0", "Eclipse Public License 2.0"),
    "bsl-1.0": ("Boost Software License",),
    "unlicense": ("The Unlicense",),
    "zlib": ("zlib License",),
    "cc0-1.0": ("Creative Commons Zero",),
    **{
        label: (f"{name} {version}", f"{name} {version.replace('version ', 'v')}")
        for label, (name, version) in _GNU_LICENSES.items()
    },
}
_SPDX_TAG = "SPDX-License-Identifier"

# SPDX tags, titles, standard notices and distinctive sentences of common licenses.
NOTICES = (
    # Tags allow partial matches so that the second license in "A OR B" is also detected.
    *(
        Template(label, f"{_SPDX_TAG}: {label}", (_SPDX_TAG, label))
        for label in _TITLES
    ),
    *(Template(label, title) for label, titles in _TITLES.items() for title in titles),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("free of charge", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "bsd-3-clause",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        ("endorse or promote", "prior written permission"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "epl-2.0",
        "made available under the terms of the Eclipse Public License 2.0",
        ("Eclipse Public License", "2.0"),
    ),
    Template(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("Boost Software License",),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        Template(label, notice_format.format(*phrases), phrases)
        for label, phrases in _GNU_LICENSES.items()
        for notice_format in _GNU_WORDINGS
    ),
    *(
        Template(f"cc-{code}-{version}", f"{name} {version}")
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for full_name in [
            terms if version == "4.0" else terms.replace("NoDerivatives", "NoDerivs")
        ]
        for name in (f"CC {code}", f"Creative Commons {full_name}")
    ),
)
