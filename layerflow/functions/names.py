"""Column names in expressions."""


def quoted(name: str) -> str:
    """A column name that may hold dots, spaces or backquotes, as ``F.col`` takes it."""
    return "`" + name.replace("`", "``") + "`"
