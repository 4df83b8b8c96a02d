"""The tamper-evident audit trail: each event's hash covers its content and its predecessor's hash."""
