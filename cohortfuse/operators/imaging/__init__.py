"""Operators that stack decoded slice files and segmentation frames into volumes."""
