"""Dataset splitting, feature scaling, PCA, gradient-boosted trees and model evaluation."""
