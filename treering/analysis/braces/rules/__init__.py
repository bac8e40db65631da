"""Rules that identify branches, calls, fields, local variables and types in each brace language.

Branch and call rules are SQL conditions on the columns of :mod:`treering.analysis.braces.tokens`. The rest are Java
regular expressions that run on masked and annotated code unless noted otherwise. Several rely on matches not
overlapping: an earlier alternative consumes a false positive so that a later one cannot match it.
"""

from treering.analysis.braces.rules.csharp import CSHARP
from treering.analysis.braces.rules.go import GO
from treering.analysis.braces.rules.java import JAVA
from treering.analysis.braces.rules.rust import RUST
from treering.analysis.braces.rules.script import JAVASCRIPT, TYPESCRIPT

RULES = {
    "java": JAVA,
    "javascript": JAVASCRIPT,
    "typescript": TYPESCRIPT,
    "go": GO,
    "rust": RUST,
    "csharp": CSHARP,
}
BRACE_LANGUAGES = list(RULES)
