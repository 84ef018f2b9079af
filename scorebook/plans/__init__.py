"""Load jobs that stage raw logs, then build, publish and refresh the typed tables."""
