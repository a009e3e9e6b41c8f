"""Reference phrases and templates for license detection."""

# Phrases that identify a license when their words appear consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Short notices, and the standard notice text that the licenses ask users to include.
TEMPLATES = (
    ("all-rights-reserved", "All rights reserved."),
    ("agpl-3", "GNU Affero General Public License, version 3"),
    (
        "agpl-3",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    (
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl-2", "GNU General Public License, version 2"),
    (
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    (
        "lgpl-2.1",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
    ),
    ("lgpl-3", "GNU Lesser General Public License, version 3"),
    (
        "lgpl-3",
        "GNU Lesser General Public License as published by the Free Software Foundation, either version 3",
    ),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
