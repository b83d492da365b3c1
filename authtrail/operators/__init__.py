"""DataFrame-to-DataFrame operators over events, sessions, findings, registry and evidence."""
