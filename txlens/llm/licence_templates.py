"""Licence text and notice templates used by the licence scanner."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from txlens.sources.files import HadoopPath

MAX_TEMPLATE_BYTES = 16 << 20


@dataclass(frozen=True)
class Template:
    """One wording of a ``licence``. A matching passage must also contain every word in ``required``."""

    licence: str
    text: str
    required: str = ""


# Common phrasings of a one-sentence licence notice.
_NOTICE_FORMATS = [
    f"{subject}{verb} under {article}{{}}"
    for subject in ("", "This work is ", "This project is ")
    for verb in ("licensed", "released", "distributed")
    for article in ("", "the ", "the terms of the ", "a ")
]

# Licence names by SPDX identifier.
_LICENCE_NAMES = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"),
}
_GNU_FAMILIES = {
    "GPL": ("", ("2.0", "3.0")),
    "LGPL": ("Lesser ", ("2.1", "3.0")),
    "AGPL": ("Affero ", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# The opening sentences of standard licence headers.
_LICENCE_HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions:",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "All-Rights-Reserved": "All rights reserved.",
}


def standard_templates() -> list[Template]:
    """Return notice, SPDX tag and header templates for common licences. Use ``read_templates`` to load more."""
    names_by_licence = dict(_LICENCE_NAMES)
    templates = [Template(licence, text) for licence, text in _LICENCE_HEADERS.items()]
    for family, (qualifier, versions) in _GNU_FAMILIES.items():
        for version in versions:
            licence, short_version = f"{family}-{version}", version.removesuffix(".0")
            title = f"GNU {qualifier}General Public License"
            names_by_licence[licence] = (
                f"{title}, version {short_version}",
                f"{title} v{version}",
                f"{family}v{short_version}",
            )
            header = (
                f"This program is free software: you can redistribute it and/or modify it under the terms of the "
                f"{title} as published by the Free Software Foundation, either version {short_version} of the License, "
                f"or (at your option) any later version."
            )
            templates.append(
                Template(licence, header, required=f"{title} {short_version}")
            )
    for qualifier in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in qualifier.split("-"))
        for version, scope in (("3.0", "Unported"), ("4.0", "International")):
            title = f"Creative Commons {terms} {version} {scope} License"
            names_by_licence[f"CC-{qualifier}-{version}"] = (
                f"CC {qualifier} {version}",
                title,
            )
    for licence, names in names_by_licence.items():
        templates.append(
            Template(licence, f"SPDX-License-Identifier: {licence}", required=licence)
        )
        templates += [
            Template(licence, phrase.format(name), f"under {name}")
            for name in names
            for phrase in _NOTICE_FORMATS
        ]
    return templates


def read_templates(spark: SparkSession, folder: str) -> list[Template]:
    """Load full licence texts from a folder of ``<identifier>.txt`` files, such as the SPDX licence list."""
    folder_path = HadoopPath(spark, folder)
    files = {
        name.removesuffix(".txt"): folder_path / name
        for name in sorted(folder_path.names())
        if name.endswith(".txt")
    }
    if sum(file.size() for file in files.values()) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"the templates in {folder} exceed the {MAX_TEMPLATE_BYTES} bytes that may be broadcast"
        )
    return [
        Template(licence, file.read().decode(errors="replace"))
        for licence, file in files.items()
    ]
