"""Readers and writers: raw files, feature groups, saved volumes and exports."""
