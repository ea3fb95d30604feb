"""Path classification as column expressions: pruned folders, language, manifests, output path.

Kept as expressions (not joins) so any job can classify paths inside its scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transloom.functions.text import file_name, raw_suffix, suffix

# Build, vendor, cache and tool folders whose files are left out of the corpus.
SKIPPED_DIRS = [".git", "__pycache__", "node_modules", ".venv", "venv", "dist", "build",
                "target", ".idea", ".vscode"]

# File suffix to source language.
LANGUAGE_BY_SUFFIX = {
    ".py": "python", ".java": "java", ".go": "go", ".rs": "rust", ".js": "javascript",
    ".ts": "typescript", ".cpp": "cpp", ".c": "c", ".cs": "csharp", ".rb": "ruby",
    ".kt": "kotlin", ".swift": "swift",
}

# Package-manifest file names.
MANIFEST_NAMES = ["requirements.txt", "Cargo.toml", "go.mod", "pom.xml", "package.json",
                  "build.gradle"]

# Output suffix per target language; any other target gets ".txt".
TARGET_SUFFIX = {"rust": ".rs", "go": ".go", "java": ".java", "typescript": ".ts",
                 "javascript": ".js", "python": ".py"}


def _escape(name: str) -> str:
    return "".join("\\" + c if c in ".^$|?*+()[]{}\\" else c for c in name)


_SKIP_PATTERN = "(?:^|/)(?:" + "|".join(_escape(d) for d in SKIPPED_DIRS) + ")/"


def in_skipped_dir(path: Column) -> Column:
    """True when a directory part of the path (not the file name) is a skipped folder."""
    return path.rlike(_SKIP_PATTERN)


def _map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def language_of(path: Column) -> Column:
    """Language from the lower-cased last suffix; null when it is not a mapped one."""
    return F.try_element_at(_map_literal(LANGUAGE_BY_SUFFIX), suffix(path))


def manifest_of(path: Column) -> Column:
    """The file name when it is a package manifest, else null."""
    name = file_name(path)
    return F.when(name.isin(MANIFEST_NAMES), name)


def target_suffix(target_lang: Column) -> Column:
    return F.coalesce(F.try_element_at(_map_literal(TARGET_SUFFIX), target_lang), F.lit(".txt"))


def output_path(path: Column, target_lang: Column) -> Column:
    """Path with the file name's last suffix swapped for the target's (or appended)."""
    old = raw_suffix(path)
    base = F.when(old == "", path).otherwise(
        path.substr(F.lit(1), F.length(path) - F.length(old)))
    return F.concat(base, target_suffix(target_lang))
