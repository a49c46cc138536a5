"""Detect and redact personally identifiable information (PII).

Strict detectors identify PII by format alone (`detectors`). High-recall patterns generate
additional, overlapping spans with format and context features (`candidates`). Boosted trees score
these candidates, and a calibrated threshold per PII kind decides which to accept (`model`).
`redaction` combines these stages.
"""
