"""Text templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text snippet and its label.

    Set similarity is unreliable for short phrases, so a template can be marked ``verbatim`` to
    also require its words to appear consecutively.
    """

    label: str
    text: str
    verbatim: bool = False


# Short phrases that name a license.
PHRASES = (
    Template("mit", "under the MIT License", True),
    Template("apache-2", "Apache License, Version 2", True),
    Template("cc-by-nc", "CC BY-NC", True),
    Template("cc-by-sa", "CC BY-SA", True),
    Template("cc-by-nd", "CC BY-ND", True),
    Template("cc-by", "CC BY 4.0", True),
    Template("cc0", "CC0 1.0", True),
    Template("gpl-2", "GNU General Public License, version 2", True),
    Template("gpl-3", "GNU General Public License, version 3", True),
    Template("lgpl", "GNU Lesser General Public License", True),
    Template("agpl", "GNU Affero General Public License", True),
    Template("all-rights-reserved", "All rights reserved", True),
)

# Sentences from standard license notices, fuzzy-matched so that reworded copies are detected.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    Template(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in "
        "compliance with the License",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

TEMPLATES = (*PHRASES, *NOTICES)
