"""Error phrases raised by the engine.

Callers and monitoring match on these phrases, so they are part of the API.
"""

# Phrases that name the stage a failure belongs to.
ERROR_READING_SOURCES = "Error reading sources"
ERROR_SCHEMA_CONVERSION = "Error in schema conversion"
UNKNOWN_STEP_TYPE = "Unknown transformation rule"
UNKNOWN_STEP_INPUT = "Unknown transformation input"
UNKNOWN_VALIDATION_RULE = "Unknown validation rule"
ERROR_DURING_VALIDATION = "Error during validation"
UNKNOWN_FUNCTION = "Unknown function"
ERROR_PROCESSING_SINK = "Error processing sink"
ERROR_WRITING_PATH = "Error writing DataFrame to path"
INVALID_CONFIGURATION = "Invalid configuration"


class ConfigError(Exception):
    """A configuration document is invalid; ``phrase`` names the failing stage."""

    def __init__(self, phrase: str, detail: str, exc_type: type[Exception] = RuntimeError):
        super().__init__(f"{phrase}: {detail}")
        self.phrase = phrase
        self.detail = detail
        self.exc_type = exc_type

    def as_engine_error(self) -> Exception:
        """The exception type the engine raises for this fault."""
        return self.exc_type(f"{self.phrase}: {self.detail}")
