"""Reference phrases for training the licence classifier and validating its predictions."""

# Licence names and aliases, by family.
NAMES = {
    "apache": ("Apache License, Version 2.0", "Apache-2.0"),
    "mit": ("MIT License", "MIT", "Expat License"),
    "bsd": ("BSD License", "BSD-3-Clause", "2-Clause BSD License", "New BSD License"),
    "gpl": ("GNU General Public License", "GNU GPL", "GPL-2.0-only", "GPLv2", "GPLv3"),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-3.0-only",
        "LGPLv3",
    ),
    "agpl": ("GNU Affero General Public License", "AGPL-3.0-only", "AGPLv3"),
    "mpl": ("Mozilla Public License", "MPL-1.1"),
    "cc-by": ("CC BY 2.0", "Creative Commons Attribution License"),
    "cc-by-sa": (
        "CC BY-SA 2.0",
        "Creative Commons Attribution-ShareAlike License",
        "Creative Commons Attribution-Share Alike License",
    ),
    "cc-by-nc": (
        "CC BY-NC 2.0",
        "Creative Commons Attribution-NonCommercial License",
        "Creative Commons Attribution Non-Commercial License",
    ),
    "cc-by-nd": (
        "CC BY-ND 2.0",
        "Creative Commons Attribution-NoDerivatives License",
        "Creative Commons Attribution-NoDerivs License",
    ),
    "public-domain": ("public domain", "CC0", "Unlicense"),
}

# Licences outside the supported families.
UNLISTED_NAMES = (
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Common Development and Distribution License",
    "Eclipse Public License, Version 2.0",
    "European Union Public Licence",
    "GNU Free Documentation License",
    "ISC",
    "SIL Open Font License",
    "zlib License",
)

# Templates for common licence grants; the placeholder takes a licence name.
GRANTS = (
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}",
    "Published under the {}",
    "Available under the {}",
    "Provided under the {}",
    "Under the terms of the {}",
    "Is covered by the {}",
    "Is governed by the {}",
    "Is subject to the {}",
    "SPDX-License-Identifier: {}",
    "Subject to the terms of the {}",
)

# Templates that mention a licence without granting it.
MENTIONS = (
    "This file is not licensed under the {}",
    "It is no longer available under the {}",
    "The licence is compatible with the {}",
    "We read an essay about the {}",
)

# Regex patterns indicating that a licence in the next few words is negated or covers another work.
DISCLAIMERS = (
    "(?:not|never|no longer|isn t|aren t)(?: been| be| yet)? (?:all rights|available|covered"
    "|dedicated|distributed|in|licensed|placed|provided|published|released|subject|under)",
    "(?:in)?compatible with",
    "instead of",
    "with a work",
)

# These notices also appear in other licences' texts, so a nearby licence match takes precedence.
WEAK_NOTICES = (
    "All rights reserved",
    "You may not use this file except in compliance with the License",
)

# Standard notices, titles and opening sentences of the public licence texts, by licence family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License, Version 2.0, January 2004",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
        "You may not use this file except in compliance with the License",
    ),
    "mit": (
        "Released under the MIT License",
        "Licensed under the MIT license",
        "Distributed under the terms of the MIT license",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License",
        "Licensed under the BSD 2-Clause License",
        "Released under the BSD license",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "gpl": (
        "Licensed under the GNU General Public License, version 3",
        "Released under the GNU General Public License, version 2",
        "Distributed under the GNU GPL",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "GNU General Public License, Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "Distributed under the GNU LGPL",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "GNU Lesser General Public License, Version 3, 29 June 2007",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3",
        "Distributed under the GNU AGPL",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License",
    ),
    "mpl": (
        "Licensed under the Mozilla Public License, Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "Available under a CC BY 3.0 license",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License",
    ),
    "public-domain": (
        "Dedicated to the public domain under CC0 1.0 Universal",
        "This work is in the public domain",
        "It is in the public domain",
        "Placed in the public domain",
        "Released into the public domain",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Proprietary and confidential",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission",
    ),
}

# Negative examples that use similar vocabulary but refer to none of the supported families.
HARD_NEGATIVES = (
    "The motorist was released after showing a valid license",
    "The premises are licensed under the local liquor act",
    "Licensed under the terms of a separate agreement",
    "Released under the Example License, Version 1.0",
    "SPDX-License-Identifier: LicenseRef-other",
    "Version 2.0 was released to the general public",
    "She studied at MIT and later ran an Apache server",
    "All seats are reserved, and all rights of way are marked",
    "The gnu grazed on the commons under the trees",
    "This work is free of charge, and you may use this program without permission",
    "The public bought a domain for this software",
)
