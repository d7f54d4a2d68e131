"""Shape, intensity and texture features of tumours, computed from voxel tables."""
