"""Constraint violation errors and their SQLSTATE codes."""

# Standard SQLSTATE codes.
SQLSTATE_STRING_TOO_LONG = "22001"
SQLSTATE_INVALID_CAST = "22018"
SQLSTATE_INTEGRITY_VIOLATION = "23000"
SQLSTATE_TRANSACTION_ROLLBACK = "40000"
SQLSTATE_BUSINESS_RULE_VIOLATION = "45000"


class ConstraintError(Exception):
    """A change violated a constraint and was rejected in full; no table was modified."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{message} (SQLSTATE {code})")
        self.code = code
        self.message = message
