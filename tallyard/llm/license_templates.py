"""Default licence name and notice templates for licence scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a licence.

    Without key phrases, all its words must appear consecutively. With key phrases, it is treated
    as a notice and matched fuzzily, but every key phrase must still match exactly.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The names of the common licence families.
FAMILY_NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

# Names of specific versions and variants, labelled by SPDX identifier where one exists.
VERSION_NAMES = (
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("gfdl", "GNU Free Documentation License"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("mpl", "Mozilla Public License"),
    Template("cc-by-4.0", "CC BY 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc0-1.0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The opening sentences of standard notices, in the wording their licences prescribe.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("permission is hereby granted", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("with or without fee", "is hereby granted"),
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        ("you can redistribute", "gnu general public"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("is subject to", "mozilla public", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
)

TEMPLATES = FAMILY_NAMES + VERSION_NAMES + NOTICES
