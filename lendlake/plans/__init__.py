"""End-to-end jobs run by a scheduler: setup, full reload, loading all feeds, report packs and exports."""
